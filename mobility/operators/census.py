"""Census tract cleaning and the reports that explain it.

As with trips, one ordered rule list drives the filter and the rejection
report. Shares are computed once and tested on the unit interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobility.functions.columns import fails, safe_ratio, tract_id_from_geo_id
from mobility.schemas import (
    CENSUS_DATASET,
    CENSUS_REQUIRED_COLUMNS,
    CLEAN_CENSUS_SCHEMA,
    conform_schema,
    require_columns,
)

# County of interest: state 17, county 031.
COUNTY_PREFIX = "17031"

# Denominators that must be present and positive, with their rule names.
POSITIVE_DENOMINATORS = (
    ("commuters_positive", "commuters_16_over"),
    ("workers_positive", "workers_16_and_over"),
    ("households_positive", "households"),
    ("pop_positive", "total_pop"),
)

# Each share: output name, numerator, denominator.
SHARE_SPECS = (
    ("car_share", "commuters_by_car_truck_van", "commuters_16_over"),
    ("transit_share", "commuters_by_public_transportation", "commuters_16_over"),
    ("walk_share", "walked_to_work", "commuters_16_over"),
    ("work_home_share", "worked_at_home", "workers_16_and_over"),
    ("no_car_share", "no_cars", "households"),
    ("bachelors_rate", "bachelors_degree_2", "total_pop"),
    ("children_share", "children", "total_pop"),
    ("in_school_share", "in_school", "total_pop"),
)


def share_columns(specs=SHARE_SPECS) -> dict[str, Column]:
    """The shares as ``safe_ratio`` columns, keyed by output name."""
    return {name: safe_ratio(num, den) for name, num, den in specs}


def census_rules(prefix: str = COUNTY_PREFIX, specs=SHARE_SPECS) -> list[tuple[str, Column]]:
    """The census cleaning rules in their fixed order, as (name, test) pairs.

    Share rules read share columns, so apply them to ``with_shares(df)``.
    """
    tract = F.col("tract_id")
    rules = [
        ("tract_id_found", tract != F.lit("")),
        ("county_17031", tract.startswith(prefix)),
    ]
    rules += [(name, F.col(column) > 0) for name, column in POSITIVE_DENOMINATORS]
    rules += [(f"{name}_in_unit", F.col(name).between(0.0, 1.0)) for name, _, _ in specs]
    return rules


def with_shares(census: DataFrame, specs=SHARE_SPECS) -> DataFrame:
    """Adds ``tract_id`` from ``geo_id`` and the eight shares in one projection."""
    return census.withColumns(
        {"tract_id": tract_id_from_geo_id("geo_id"), **share_columns(specs)}
    )


def filter_id_prefix(census: DataFrame, prefix: str = COUNTY_PREFIX, column: str = "tract_id") -> DataFrame:
    """Rows whose id starts with ``prefix``; the empty id of an unparsable geo_id never does."""
    return census.where(F.col(column).startswith(prefix))


def filter_positive(census: DataFrame, columns=tuple(c for _, c in POSITIVE_DENOMINATORS)) -> DataFrame:
    """Rows where every column is present and greater than zero."""
    for column in columns:
        census = census.where(F.col(column) > 0)
    return census


def filter_unit_interval(census: DataFrame, columns=tuple(name for name, _, _ in SHARE_SPECS)) -> DataFrame:
    """Rows where every column lies in [0, 1]; a NULL drops the row."""
    for column in columns:
        census = census.where(F.col(column).between(0.0, 1.0))
    return census


def _clean_projection() -> list[Column]:
    return [
        F.col("tract_id"),
        F.col("total_pop").cast("long").alias("total_pop"),
        F.col("households").cast("long").alias("households"),
        F.col("commuters_16_over").cast("long").alias("commuters_16_over"),
        F.col("car_share"),
        F.col("transit_share"),
        F.col("walk_share"),
        F.col("work_home_share"),
        F.col("no_car_share"),
        F.col("children_share"),
        F.col("in_school_share"),
        F.col("median_income").cast("double").alias("median_income"),
        F.col("income_per_capita").cast("double").alias("income_per_capita"),
        F.col("bachelors_rate"),
    ]


def require_text_geo_id(census: DataFrame) -> None:
    """Rejects a floating-point ``geo_id``: it prints in exponent form and would match no tract."""
    if isinstance(census.schema["geo_id"].dataType, (T.FloatType, T.DoubleType)):
        raise ValueError("ACS geo_id must be text or an integer, not a floating-point number")


def clean_census_with_geo_id(census: DataFrame, prefix: str = COUNTY_PREFIX) -> DataFrame:
    """Clean census rows with the raw ``geo_id`` kept in front, for reports on id spellings."""
    require_columns(census, CENSUS_REQUIRED_COLUMNS, CENSUS_DATASET)
    require_text_geo_id(census)
    kept = with_shares(census)
    for _, test in census_rules(prefix):
        kept = kept.where(test)
    return kept.select(F.col("geo_id"), *_clean_projection())


def clean_census(census: DataFrame, prefix: str = COUNTY_PREFIX) -> DataFrame:
    """County tracts with positive denominators and all eight shares in [0, 1].

    Counts become bigint; incomes pass through unchecked. No de-duplication: two
    spellings of one tract give two rows. Filters and projections only.
    """
    return conform_schema(clean_census_with_geo_id(census, prefix), CLEAN_CENSUS_SCHEMA)


def census_rejection_report(census: DataFrame, prefix: str = COUNTY_PREFIX) -> DataFrame:
    """Per rule, the raw census rows failing it, plus ``kept`` for rows passing all rules."""
    require_columns(census, CENSUS_REQUIRED_COLUMNS, CENSUS_DATASET)
    rules = census_rules(prefix)
    passes_all = F.lit(True)
    for _, test in rules:
        passes_all = passes_all & F.coalesce(test, F.lit(False))
    aggs = [F.count_if(fails(test)).alias(name) for name, test in rules]
    aggs.append(F.count_if(passes_all).alias("kept"))
    names = [name for name, _ in rules] + ["kept"]
    return with_shares(census).agg(*aggs).unpivot([], names, "rule", "n_failing")


def census_id_normalization(census: DataFrame, prefix: str = COUNTY_PREFIX) -> DataFrame:
    """Each raw ``geo_id`` with its extracted tract id and whether it lies in the county."""
    tract = tract_id_from_geo_id("geo_id")
    return census.select(
        F.col("geo_id"),
        tract.alias("tract_id"),
        tract.startswith(prefix).alias("in_county"),
    )


def duplicate_census_tracts(census: DataFrame, prefix: str = COUNTY_PREFIX) -> DataFrame:
    """Tracts with more than one clean census row, and the raw ids that produced them.

    The id list is gathered per tract only, and a tract has a handful of
    spellings at most, so no group grows with the data.
    """
    return (
        clean_census_with_geo_id(census, prefix)
        .groupBy("tract_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_list("geo_id")).alias("geo_ids"),
        )
        .where(F.col("n_rows") > 1)
    )
