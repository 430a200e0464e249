"""Divides rows into segments with alike traits, by k-means in passes over the distributed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobility.session import checkpoint_root

# A trait that varies less than this, relative to its size, is constant up to rounding.
NOISE = 1e-12


def _distance(traits: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(t) - F.lit(float(c))) ** 2 for t, c in zip(traits, centre)), F.lit(0.0))


def _nearest(traits: Sequence[str], centres: list[list[float]]) -> Column:
    """(distance, segment) of the nearest centre; of equally near ones the first."""
    return F.array_min(F.array(*[F.struct(_distance(traits, c).alias("d"), F.lit(i).alias("segment")) for i, c in enumerate(centres)]))


def segment_by_traits(rows: DataFrame, traits: Sequence[str], k: int = 4, most_passes: int = 200) -> DataFrame:
    """``rows`` with ``segment``, from 0 to ``k`` - 1, by their ``traits``.

    Traits are compared after scaling each to mean 0 and standard deviation 1; a constant trait, and a NULL,
    counts as 0. The first centres are the row farthest from the mean and then, in turn, the row
    farthest from all centres so far. Each pass moves every centre to the mean of the rows nearest to it, until none
    moves. A centre left without rows starts again at the row that is farthest from its own. Only centres
    reach the driver. Rows with equal traits share a segment, and with fewer than ``k`` different rows there are fewer segments.
    """
    stats = rows.agg(*[f(t) for t in traits for f in (F.avg, F.stddev_pop)]).first()
    scaled = {}
    for i, t in enumerate(traits):
        mean, spread = stats[2 * i], stats[2 * i + 1]
        varies = spread and spread > NOISE * abs(mean)
        scaled[f"_t{i}"] = F.coalesce((F.col(t) - F.lit(mean)) / F.lit(spread), F.lit(0.0)) if varies else F.lit(0.0)
    checkpoint_root(rows.sparkSession)
    points, names = rows.withColumns(scaled).checkpoint(), list(scaled)

    def farthest(centres: list[list[float]]) -> list[float] | None:
        gap = _nearest(names, centres)["d"]
        found = points.agg(F.max(F.struct(gap.alias("gap"), *names))).first()[0]
        return list(found[1:]) if found and found[0] > 0 else None

    centres: list[list[float]] = []
    while len(centres) < k and (further := farthest(centres or [[0.0] * len(names)])):
        centres.append(further)
    centres = centres or [[0.0] * len(names)]
    for _ in range(most_passes):
        near = points.withColumn("_near", _nearest(names, centres))
        found = near.groupBy("_near.segment").agg(*[F.avg(t) for t in names]).collect()
        moved: list = [None] * len(centres)
        for segment, *mean in found:
            moved[segment] = mean
        for i in (i for i, c in enumerate(moved) if c is None):
            moved[i] = farthest([c for c in moved if c] or centres) or centres[i]
        still = all(abs(a - b) <= NOISE for x, y in zip(moved, centres) for a, b in zip(x, y))
        centres = moved
        if still:
            break
    return points.withColumn("segment", _nearest(names, centres)["segment"].cast("int")).select(*rows.columns, "segment")
