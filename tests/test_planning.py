"""The planning analyses, against comparing everything with everything on small rows made up here."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from mobility.operators import fares, flows, forecast, hidden, levels, neighbours, places, segments, shifts
from mobility.operators.demand import build_demand
from mobility.operators.census import clean_census
from mobility.operators.geo import GEOMETRY_TYPE
from mobility.operators.trips import clean_trips
from mobility.plans import streams
from mobility.sources import monthly
from tests.conftest import tables_dir
from tests.test_cleaning_rules import BASE_TRIP

TRIP = "unique_key string, taxi_id string, trip_start_timestamp timestamp, trip_seconds long, trip_miles double, fare double, tips double, trip_total double, pickup_census_tract long, dropoff_census_tract long, pickup_community_area long, pickup_centroid_longitude double, pickup_centroid_latitude double"
NAMES = [x.split()[0] for x in TRIP.split(", ")]


def trip_table(spark, changes):
    """Trips made up for the tests, each with a key of its own unless it names one."""
    rows = [{**dict.fromkeys(NAMES), **BASE_TRIP, "unique_key": str(i), **change} for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[n] for n in NAMES) for r in rows], TRIP)


def angle(a, b):
    lon, lat, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * math.asin(min(math.sqrt(h), 1))


@pytest.mark.parametrize("n, spread", [(1, 1), (5, 1), (60, 0.2), (60, 180)])
def test_neighbours_equal_comparing_all_pairs(spark, n, spread):
    rng = random.Random(n)
    points = {f"t{i:02}": (rng.uniform(-spread, spread), rng.uniform(-spread, spread) / 2) for i in range(n)}
    points |= {"same1": (0.0, 0.0), "same2": (0.0, 0.0), "west": (-0.1, 0.0), "east": (0.1, 0.0)} if n > 5 else {}
    rows = spark.createDataFrame([(k, *p) for k, p in points.items()], "id string, longitude double, latitude double")
    found: dict = {}
    for r in neighbours.nearest(rows, "id", 4).collect():
        found.setdefault(r.id, set()).add(r.neighbour)
    for key, p in points.items():
        ranked = sorted((round(angle(p, q), 12), other) for other, q in points.items() if other != key)
        assert found.get(key, set()) == {other for _, other in ranked[:4]}


def test_hot_spots_by_hand(spark):
    """Five marks on a line; the neighbourhood of each is itself and its nearest other."""
    rows = [(f"m{i}", float(i**2), 0.0, x) for i, x in enumerate([4.0, 2.0, 0.0, 0.0, 0.0])]
    marks = spark.createDataFrame([*rows, ("off the map", None, None, 99.0)], "id string, longitude double, latitude double, x double")
    found = {r.id: r for r in neighbours.hot_spots(marks, "id", "x", 1).collect()}
    assert {k: r.neighbourhood_mean for k, r in found.items()} == {"m0": 3.0, "m1": 3.0, "m2": 1.0, "m3": 0.0, "m4": 0.0}
    assert found["m0"].z_score == pytest.approx((3 - 1.2) / (1.6 * math.sqrt(3 / (2 * 4))))
    moved = neighbours.hot_spots(marks.selectExpr("id", "longitude", "latitude", "x + 7 as x"), "id", "x", 1).collect()
    assert all(r.z_score == pytest.approx(found[r.id].z_score) for r in moved)
    assert all(r.z_score is None for r in neighbours.hot_spots(marks, "id", "x", 9).collect())
    assert neighbours.hot_spots(marks.where("x < 1"), "id", "x", 1).first().z_score is None


@pytest.mark.parametrize("case", ["spread", "few", "one", "none"])
def test_segments_keep_their_laws(spark, case):
    rng = np.random.default_rng(4)
    values = {"spread": rng.normal(size=(80, 2)) * [1, 1000], "few": np.repeat([[1.0, 2.0], [3.0, 2.0], [5.0, 2.0]], 4, axis=0), "one": np.ones((3, 2)), "none": np.ones((0, 2))}[case]
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(values)], "id long, a double, b double")
    found = {r.id: r.segment for r in segments.segment_by_traits(rows, ["a", "b"]).collect()}
    assert len(found) == len(values)
    if not found:
        return
    own = np.array([found[i] for i in range(len(values))])
    assert len(set(own)) == {"spread": 4, "few": 3, "one": 1}[case]
    scale = values.std(axis=0)
    scaled = (values - values.mean(axis=0)) / np.where(scale > 0, scale, 1)
    gaps = {s: ((scaled - scaled[own == s].mean(axis=0)) ** 2).sum(axis=1) for s in set(own)}
    assert all(gaps[s][i] <= min(g[i] for g in gaps.values()) + 1e-9 for i, s in enumerate(own))


def square(x, y, side):
    x, y = float(x), float(y)
    return [(x, y), (x + side, y), (x + side, y + side), (None, None), (x, y + side), (x, y)]


def test_points_in_polygons_with_holes(spark):
    shapes = [("a", [[square(0, 0, 0.1), square(0.02, 0.02, 0.02)], [square(1, 1, 0.01)]]), ("b", [[square(0.05, 0.05, 0.1)]]), ("c", None), ("d", [[], [[]]])]
    boundaries = spark.createDataFrame(shapes, f"geoid10 string, geometry {GEOMETRY_TYPE.simpleString()}")
    points = {(0.01, 0.01): ["a"], (0.03, 0.03): None, (0.07, 0.07): ["a", "b"], (1.005, 1.005): ["a"], (0.12, 0.12): ["b"], (0.5, 0.5): None, (-0.01, 0.05): None}
    found = {(r.px, r.py): r.tracts for r in places.containing_tracts(spark.createDataFrame(list(points), "px double, py double"), boundaries).collect()}
    assert found == {p: tracts for p, tracts in points.items() if tracts}


def test_trips_outside_their_tract(spark):
    """Tract 17031010100 is a square; other points lie in its neighbour, nowhere, or are unknown."""
    shapes = [("17031010100", [[square(0, 0, 0.1)]]), ("17031010200", [[square(0.1, 0, 0.1)]])]
    boundaries = spark.createDataFrame(shapes, f"geoid10 string, geometry {GEOMETRY_TYPE.simpleString()}")
    at = [(0.05, 0.05), (0.15, 0.05), (0.15, 0.05), (5.0, 5.0), (None, 0.0), (math.nan, 0.0)]
    changes = [{"pickup_centroid_longitude": x, "pickup_centroid_latitude": y} for x, y in at]
    trips = trip_table(spark, [*changes, {**changes[3], "pickup_census_tract": 17031999999}])
    found = {tuple(r) for r in places.trips_outside_their_tract(trips, boundaries).collect()}
    assert found == {("17031010100", "17031010200", 2), ("17031010100", None, 1)}


def shifts_one_by_one(trips):
    found = {}
    for cab in {t[0] for t in trips}:
        last = None
        for _, start, seconds, miles in sorted(t for t in trips if t[0] == cab):
            end = start + seconds
            if last is None or start - last["end"] >= 8 * 3600:
                last = found[cab, start] = {"end": end, "n": 0, "miles": 0.0, "busy": 0}
                covered = start
            last["busy"] += max(0, end - max(start, covered))
            covered = last["end"] = max(last["end"], end)
            last["n"] += 1
            last["miles"] += miles
    return found


def test_shifts_equal_going_through_the_trips(spark):
    """Made-up trips: a busy cab that drives over midnight, overlaps and rests of exactly eight hours."""
    rng, base = random.Random(6), int(datetime(2017, 5, 1, tzinfo=timezone.utc).timestamp())
    trips = [("busy", base + 900 * rng.randrange(900), 60 * rng.randrange(5, 200), 5.0) for _ in range(150)]
    trips += [("even", base + hour * 3600, 3600, 9.0) for hour in (0, 9, 17, 25, 47)] + [("night", base + 85_500, 900, 3.0), ("night", base + 86_400, 1200, 3.0)]
    changes = [{"taxi_id": c, "trip_start_timestamp": datetime.fromtimestamp(s, timezone.utc), "trip_seconds": n, "trip_miles": m * n / 900} for c, s, n, m in trips]
    trips = [(c, s, n, m * n / 900) for c, s, n, m in trips]
    copies = [{**c, "unique_key": str(i)} for i, c in enumerate(changes)][:40]
    table = trip_table(spark, [*changes, *copies, {"taxi_id": None}, {**changes[0], "pickup_census_tract": None, "trip_seconds": 0}])
    found = {(r.taxi_id, int(r.shift_start.timestamp())): r for r in shifts.cab_shifts(table).collect()}
    expected = shifts_one_by_one(trips)
    assert found.keys() == expected.keys()
    for key, e in expected.items():
        r = found[key]
        assert (int(r.shift_end.timestamp()), r.n_trips) == (e["end"], e["n"])
        assert (r.miles, r.busy_minutes) == (pytest.approx(e["miles"]), pytest.approx(e["busy"] / 60))
        assert r.busy_minutes + r.idle_minutes == pytest.approx((e["end"] - key[1]) / 60)


def test_divisions_equal_trying_all():
    rng = np.random.default_rng(3)
    for case in range(40):
        series = np.concatenate([rng.poisson(m, 5) for m in rng.choice([1, 3, 12], 3)]).astype(float)
        n, noise = len(series), np.mean(np.diff(series) ** 2) / 2

        def cost(cuts):
            return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() + 3 * math.log(n) * noise for a, b in zip(cuts, [*cuts[1:], n]))

        every = [(0, *c) for k in range(4) for c in itertools.combinations(range(1, n), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))]
        assert cost(levels.divide(series, 3)) == pytest.approx(min(map(cost, every)))
    assert levels.divide(np.full(365, 4.0)) == [0]


def test_a_lasting_change_of_demand_is_found(spark):
    start = datetime(2017, 1, 1, 12, tzinfo=timezone.utc)
    days = [d for d in range(365) for _ in range(2 + d % 2 + 6 * (d >= 200))]
    rows = levels.level_shifts(clean_trips(trip_table(spark, [{"trip_start_timestamp": start + timedelta(days=d)} for d in days]))).orderBy("first_day").collect()
    assert [(r.first_day.isoformat(), r.last_day.isoformat()) for r in rows] == [("2017-01-01", "2017-07-19"), ("2017-07-20", "2017-12-31")]
    assert [r.mean_trips for r in rows] == [pytest.approx(2.5), pytest.approx(8.5, abs=0.01)]


def test_flow_rank_equals_the_dense_solution(spark):
    trips = [("a", "b", 3), ("a", "a", 1), ("b", "c", 2), ("b", "a", 2), ("d", "c", 5), ("a", None, 9), ("c", "e", 0)]
    table = spark.createDataFrame(trips, "pickup_tract_id string, dropoff_tract_id string, trip_count long")
    found = {r.tract_id: r.flow_rank for r in flows.flow_rank(table).collect()}
    names = "abcd"
    moves = np.array([[sum(n for a, b, n in trips if (a, b) == (x, y)) for x in names] for y in names], float)
    sums = moves.sum(axis=0)
    moves = 0.85 * np.where(sums > 0, moves / np.maximum(sums, 1), 0.25) + 0.15 / 4
    expected = np.linalg.matrix_power(moves, 200) @ np.full(4, 0.25)
    assert found == {x: pytest.approx(v, rel=1e-5) for x, v in zip(names, expected)}
    assert flows.flow_rank(table.limit(0)).collect() == []


def test_fare_summaries_answer_for_any_months(spark):
    rng = random.Random(2)
    trips = [{"pickup_community_area": rng.choice([1, 2, None]), "trip_start_timestamp": datetime(2017, rng.randrange(1, 13), 5, tzinfo=timezone.utc), "trip_total": 10 + rng.random() * 90} for _ in range(6000)]
    sketches = fares.fare_sketches(trip_table(spark, trips))
    for low, high in ((1, 12), (3, 5), (7, 7)):
        for r in fares.fare_quantiles(sketches, (low, high)).collect():
            own = sorted(t["trip_total"] for t in trips if t["pickup_community_area"] == r.pickup_community_area and low <= t["trip_start_timestamp"].month <= high)
            assert r.n == len(own)
            for p, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                assert abs(own.index(value) + 1 - math.ceil(len(own) * p)) <= max(1, 0.01 * len(own))


def test_hidden_pickups_follow_the_routes(spark):
    """Two of three trips to tract 5 start in tract 1; nobody is seen going to tract 6."""
    routes = [(17031000001, 5)] * 2 + [(17031000002, 5), (17031000002, None)] + [(None, 5)] * 3 + [(None, 6)] * 4 + [(None, None), (-1, 5)]
    trips = trip_table(spark, [{"pickup_census_tract": a, "dropoff_census_tract": b} for a, b in routes])
    found = {r.tract_id: (r.located_trips, r.hidden_trips, r.estimated_trips) for r in hidden.demand_with_hidden_pickups(trips).collect()}
    assert found == {"17031000001": (2, pytest.approx(2 + 2), pytest.approx(6)), "17031000002": (2, pytest.approx(1 + 2 + 1), pytest.approx(6))}


def test_copies_of_a_trip_add_nothing_after_a_restart(spark, tmp_path):
    trips = spark.read.parquet(f"{tables_dir('sf0.001')}/taxi_trips.parquet")
    half = trips.where("unique_key < '8'")
    folder = tmp_path / "in" / "taxi_trips.parquet"
    for delivery, keys in ((half, half), (trips, trips), (trips, trips)):
        delivery.write.mode("append").parquet(str(folder))
        found = streams.stream_distinct_trips(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        assert found.columns == trips.columns
        assert Counter(r.unique_key for r in found.collect()) == Counter({r.unique_key for r in keys.collect()})


def files(root) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_a_month_can_lose_all_its_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "month int, x string")
    monthly.replace_months(rows, str(tmp_path), [1, 2])
    monthly.replace_months(rows.limit(0), str(tmp_path), [2])
    assert [tuple(r) for r in monthly.read_months(spark, str(tmp_path), rows.schema).collect()] == [(1, "a")]


def test_forecasts_use_earlier_months_only(spark):
    """Made-up demand that rises every month: the last month foretells the next one best."""
    counts = {m: 2 * m for m in range(1, 13)}
    days = [datetime(2017, 1, 1, 9, tzinfo=timezone.utc) + timedelta(days=d) for d in range(365)]
    trips = [{"trip_start_timestamp": d} for d in days for _ in range(counts[d.month])]
    new = {"pickup_census_tract": 17031000009}
    clean = clean_trips(trip_table(spark, [*trips, {**new, "trip_start_timestamp": days[-1]}]))
    found = forecast.forecast_days(clean).collect()
    assert len(found) == 31 and {r.tract_id for r in found} == {"17031010100"}
    assert {(r.forecast_trips, r.recent_mean, r.actual_trips) for r in found} == {(22.0, 22.0, 24)}
    before = clean.where("month < 12")
    assert {(r.forecast_trips, r.actual_trips) for r in forecast.forecast_days(before).collect()} == {(22.0, 0)}
    errors = {r.method: r.error for r in forecast.forecast_errors(forecast.forecast_days(clean)).collect()}
    assert errors["forecast_trips"] == pytest.approx(4 / (1 + found[0].long_mean)) and errors["long_mean"] > errors["forecast_trips"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecasts_are_as_good_as_both_means(spark, name):
    clean = clean_trips(spark.read.parquet(f"{tables_dir(name)}/taxi_trips.parquet"))
    errors = {r.method: r.error for r in forecast.forecast_errors(forecast.forecast_days(clean)).collect()}
    assert errors["forecast_trips"] <= 1.01 * min(errors.values())


def test_the_model_behind_expected_demand(spark):
    from mobility.plans import dashboard

    folder = tables_dir("sf0.001")
    model = {r.term: r.value for r in dashboard.expected_demand_model(spark, folder).collect()}
    marks = {r.tract_id: r for r in dashboard.view_income_demand(spark, folder).collect()}
    for r in dashboard.expected_tract_demand(spark, folder).collect():
        value = model["intercept"] + sum(b * marks[r.tract_id][x] for x, b in model.items() if x != "intercept")
        assert r.expected_log_trips_per_capita == pytest.approx(value)
