"""Laws the demand table obeys on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mobility.operators.demand import census_key_counts
from mobility.plans import inputs
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_keys_repeat_only_under_census_fan_out(spark, folder):
    demand = inputs.demand(spark, folder)
    keys = census_key_counts(inputs.clean_census(spark, folder))
    per_key = demand.groupBy("tract_id", "month").count().join(keys, "tract_id")
    assert per_key.where(F.col("count") != F.col("n_census_rows")).count() == 0
    assert demand.where(~F.col("month").between(1, 12)).count() == 0


def test_trip_counts_add_up_for_tracts_with_one_census_row(spark, folder):
    demand = inputs.demand(spark, folder)
    single = census_key_counts(inputs.clean_census(spark, folder)).where(F.col("n_census_rows") == 1)
    trips = inputs.clean_trips(spark, folder).join(single, "tract_id", "left_semi").count()
    counted = demand.join(single, "tract_id", "left_semi").agg(F.sum("trip_count")).first()[0] or 0
    assert counted == trips


def test_reconciliation_fan_out_is_never_negative(spark, folder):
    from mobility.plans.cleaning import demand_reconciliation

    rows = demand_reconciliation(spark, folder).collect()
    assert rows and all(r.fanout_extra >= 0 and r.matched_trips <= r.clean_trips for r in rows)


def test_stored_demand_equals_the_computed_table(spark, folder):
    stored = inputs.stored_demand(spark, folder)
    computed = inputs.demand(spark, folder)
    assert stored.columns == computed.columns
    assert stored.exceptAll(computed).count() == 0 and computed.exceptAll(stored).count() == 0
