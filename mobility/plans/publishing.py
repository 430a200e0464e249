"""Publishing the demand table: Parquet, the single sorted CSV, the typed table load.

``run_refresh`` is the full refresh. It reads each stage back from the Parquet
it just wrote, so no stage recomputes the raw scans of an earlier one, and a
rerun after a stop at any point overwrites every output with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mobility.operators import census as census_ops
from mobility.operators import demand as demand_ops
from mobility.operators import stats
from mobility.operators import trips as trip_ops
from mobility.operators.views import MONTH_RANGE, filter_month
from mobility.plans import inputs
from mobility.plans.cleaning import CLEAN_CENSUS_SQL, TRACT_MONTH_AGGREGATE_SQL
from mobility.schemas import (
    CENSUS_DATASET,
    CENSUS_REQUIRED_COLUMNS,
    DEMAND_COLUMNS,
    DEMAND_SCHEMA,
    LOADED_DEMAND_SCHEMA,
    TRIP_DATASET,
    TRIP_REQUIRED_COLUMNS,
    require_columns,
)
from mobility.session import new_work_dir
from mobility.sources.catalog import preview, replace_table, rows_loaded
from mobility.sources.csv import (
    export_single_csv,
    loadable_demand_rows,
    read_csv_strict,
    validate_staged_csv as validate_lines,
)
from mobility.sources.monthly import read_months, replace_months
from mobility.sources.parquet import write_and_reopen, write_parquet

# Catalog table holding the loaded demand.
DEMAND_TABLE = "mobility.tract_month_demand"
# Sort order of the published CSV: tract id as text, then month.
CSV_ORDER = ("tract_id", "month")


@dataclass(frozen=True)
class RefreshResult:
    """Where a full refresh wrote its outputs, and its post-load report."""

    clean_trips_path: str
    clean_census_path: str
    demand_path: str
    csv_path: str
    csv_file: str
    table: str
    rows_loaded: int
    preview: list[Row]


def run_refresh(
    spark: SparkSession,
    trips_path: str,
    census_path: str,
    output_dir: str,
    table: str = DEMAND_TABLE,
) -> RefreshResult:
    """Raw trips and census to the loaded demand table, with every intermediate write.

    Steps: check required columns (before anything is read or written); write
    clean trips, clean census and demand as Parquet; write the sorted one-file
    CSV; load the typed table strictly from that CSV; report the row count and
    a ten-row preview.
    """
    out = output_dir.rstrip("/")
    trips = spark.read.parquet(trips_path)
    census = spark.read.parquet(census_path)
    require_columns(trips, TRIP_REQUIRED_COLUMNS, TRIP_DATASET)
    require_columns(census, CENSUS_REQUIRED_COLUMNS, CENSUS_DATASET)

    clean_trips = write_and_reopen(spark, trip_ops.clean_trips(trips), f"{out}/taxi_cleaned")
    clean_census = write_and_reopen(spark, census_ops.clean_census(census), f"{out}/census_cleaned")
    demand = write_and_reopen(
        spark, demand_ops.build_demand(clean_trips, clean_census), f"{out}/tract_month_demand"
    )
    csv_path = f"{out}/demand_single_csv"
    csv_file = export_single_csv(demand, csv_path, CSV_ORDER)
    loaded = read_csv_strict(spark, csv_path).select(*DEMAND_COLUMNS)
    table_df = replace_table(spark, loaded, table, f"{out}/tables", DEMAND_SCHEMA)
    count = rows_loaded(table_df).first()["rows_loaded"]
    return RefreshResult(
        clean_trips_path=f"{out}/taxi_cleaned",
        clean_census_path=f"{out}/census_cleaned",
        demand_path=f"{out}/tract_month_demand",
        csv_path=csv_path,
        csv_file=csv_file,
        table=table,
        rows_loaded=count,
        preview=preview(table_df).collect(),
    )


def _refresh(spark: SparkSession, tables_dir: str, output_dir: str | None) -> RefreshResult:
    return run_refresh(
        spark,
        inputs.table_path(tables_dir, inputs.TRIPS),
        inputs.table_path(tables_dir, inputs.CENSUS),
        output_dir or new_work_dir(spark, "refresh"),
    )


def refresh_demand(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The full refresh; returns the loaded demand table."""
    return spark.table(_refresh(spark, tables_dir, output_dir).table)


def loaded_row_count(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The post-load row count of the demand table after a full refresh."""
    return spark.createDataFrame([(_refresh(spark, tables_dir, output_dir).rows_loaded,)], "rows_loaded long")


def preview_demand(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ten rows of the loaded demand table after a full refresh."""
    return spark.createDataFrame(_refresh(spark, tables_dir, output_dir).preview, DEMAND_SCHEMA)


def build_demand(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The 23-column demand table, written as Parquet."""
    target = output_dir or new_work_dir(spark, "demand")
    return write_and_reopen(spark, inputs.demand(spark, tables_dir), target)


def _starts_in(trips: DataFrame, months: list[int]) -> Column:
    """Trips that start in one of ``months`` of the analysed year, as ranges that can skip parts of the stored trips."""
    start, year = trip_ops.start_instant(trips), trip_ops.YEAR_START.year
    ends = [datetime(year + m // 12, m % 12 + 1, 1, tzinfo=timezone.utc) for m in range(13)]
    return reduce(or_, [(start >= F.lit(ends[m - 1])) & (start < F.lit(ends[m])) for m in months], F.lit(False))


def refresh_months(spark: SparkSession, earlier: DataFrame, delivery: DataFrame, census: DataFrame, root: str) -> DataFrame:
    """Takes a new delivery of raw trips into the demand table kept by month at ``root``.

    Only months with clean trips in ``delivery`` are computed anew, from ``earlier`` and new trips together; the files of all others
    stay. Returns a row per month of the table: new_trips, the clean trips delivered, repeated rows included; whether the
    month was rewritten; its rows, trips and revenue.
    """
    new = {r.month: r.n for r in trip_ops.clean_trips(delivery).groupBy("month").agg(F.count("*").alias("n")).collect()}
    trips = earlier.unionByName(delivery)
    clean = trip_ops.clean_trips(trips.where(_starts_in(trips, sorted(new))))
    replace_months(demand_ops.build_demand(clean, census_ops.clean_census(census)), root, new)
    counts = F.create_map(*[F.lit(x) for pair in new.items() for x in pair]) if new else F.create_map().cast("map<int,long>")
    months = read_months(spark, root, DEMAND_SCHEMA).groupBy("month").agg(
        F.count("*").alias("n_rows"), F.sum("trip_count").alias("trip_count"), F.sum("total_revenue").alias("total_revenue")
    )
    new_trips = F.coalesce(F.try_element_at(counts, "month").cast("long"), F.lit(0))
    return months.select("month", new_trips.alias("new_trips"), (new_trips > 0).alias("rewritten"), "n_rows", "trip_count", "total_revenue")


def export_demand_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The demand table as one sorted CSV file; returns the rows read back from it."""
    target = output_dir or new_work_dir(spark, "demand_csv")
    export_single_csv(inputs.demand(spark, tables_dir), target, CSV_ORDER)
    return (
        spark.read.schema(DEMAND_SCHEMA)
        .option("header", True)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(target)
    )


@dataclass(frozen=True)
class LoadReport:
    """Outcome of a strict load of staged CSV files."""

    table: str
    replaced: bool
    rows_loaded: int
    files_loaded: int
    files_rejected: int


def load_staged_demand(
    spark: SparkSession, lines: DataFrame, table: str, root: str
) -> LoadReport:
    """Strictly loads staged lines (file_name, line_no, line) into the typed table ``table``.

    Every field is validated before anything is written. Files with a bad line
    load nothing; when no file can be loaded the previous table stays as it is.
    The namespace is created if absent; each load writes a new version under
    ``root`` and then repoints the table.
    """
    status = validate_lines(lines).groupBy().agg(
        F.count_if("loadable").alias("good"), F.count_if(~F.col("loadable")).alias("bad")
    ).first()
    good, bad = status["good"] or 0, status["bad"] or 0
    if good == 0:
        return LoadReport(table=table, replaced=False, rows_loaded=0, files_loaded=0, files_rejected=bad)
    loaded = replace_table(spark, loadable_demand_rows(lines), table, root, LOADED_DEMAND_SCHEMA)
    count = rows_loaded(loaded).first()["rows_loaded"]
    return LoadReport(table=table, replaced=True, rows_loaded=count, files_loaded=good, files_rejected=bad)


def load_demand_csv(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    table: str = "mobility.loaded_demand",
) -> DataFrame:
    """Strictly loads the staged CSV lines into the typed table; files with a bad line load nothing.

    Returns the table with each row's file and line number.
    """
    root = output_dir or new_work_dir(spark, "demand_load")
    report = load_staged_demand(spark, inputs.staged_lines(spark, tables_dir), table, root)
    if not report.replaced and not spark.catalog.tableExists(table):
        return spark.createDataFrame([], LOADED_DEMAND_SCHEMA)
    return spark.table(table)


def validate_staged_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file: whether it can be loaded and where its first bad line is."""
    return validate_lines(inputs.staged_lines(spark, tables_dir))


def demand_csv_round_trip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exports demand to CSV, loads it strictly, and fails unless the rows come back identical."""
    root = (output_dir or new_work_dir(spark, "csv_round_trip")).rstrip("/")
    demand = write_and_reopen(spark, inputs.demand(spark, tables_dir), f"{root}/demand")
    export_single_csv(demand, f"{root}/csv", CSV_ORDER)
    loaded = read_csv_strict(spark, f"{root}/csv").select(*DEMAND_COLUMNS)
    # Every distinct row must occur as often in the file as in the table.
    both = demand.select(*DEMAND_COLUMNS, F.lit(1).alias("_n")).unionByName(loaded.withColumn("_n", F.lit(-1)))
    if not both.groupBy(*DEMAND_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n != 0").isEmpty():
        raise ValueError("the CSV round trip changed the demand rows")
    return loaded


@dataclass(frozen=True)
class DashboardExtract:
    """The snapshots the dashboard views read."""

    demand: DataFrame
    boundaries: DataFrame
    demand_path: str
    boundaries_path: str


def materialize_extract(
    spark: SparkSession,
    demand: DataFrame,
    boundaries: DataFrame,
    output_dir: str,
    months: tuple[int, int] = MONTH_RANGE,
) -> DashboardExtract:
    """Snapshots demand (month in ``months`` or NULL, no row cap) and boundaries as Parquet."""
    out = output_dir.rstrip("/")
    demand_snapshot = write_and_reopen(spark, filter_month(demand, *months), f"{out}/demand")
    write_parquet(boundaries, f"{out}/boundaries")
    return DashboardExtract(
        demand=demand_snapshot,
        boundaries=spark.read.parquet(f"{out}/boundaries"),
        demand_path=f"{out}/demand",
        boundaries_path=f"{out}/boundaries",
    )


def materialize_dashboard_extract(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Writes the demand and boundary snapshots; returns the demand snapshot."""
    target = output_dir or new_work_dir(spark, "dashboard_extract")
    extract = materialize_extract(
        spark, inputs.demand(spark, tables_dir), inputs.boundaries(spark, tables_dir), target
    )
    return extract.demand


def monthly_demand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand rows, tracts, trips and revenue per month."""
    return demand_ops.monthly_demand_totals(inputs.demand(spark, tables_dir))


def demand_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demand tract, the months of the sparse panel without a row."""
    return demand_ops.demand_month_coverage(inputs.demand(spark, tables_dir))


def tract_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in trips per tract over the sparse panel."""
    return demand_ops.tract_month_change(inputs.demand(spark, tables_dir))


def profile_demand_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts, NULLs and ranges of every demand column."""
    return stats.profile_columns(inputs.demand(spark, tables_dir), DEMAND_COLUMNS, exact=True)


def profile_demand_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the exact profile, with sketch-estimated distinct counts."""
    return stats.profile_columns(inputs.demand(spark, tables_dir), DEMAND_COLUMNS, exact=False)


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their names. Tests run it next to the Spark jobs and compare the results.

BUILD_DEMAND_SQL = f"""
SELECT m.tract_id, m.month, m.trip_count,
       CAST(m.trip_count AS DOUBLE) / c.total_pop AS trips_per_capita,
       CAST(m.trip_count AS DOUBLE) / c.households AS trips_per_household,
       m.total_revenue, m.avg_trip_miles, m.avg_trip_minutes, m.avg_trip_total, m.avg_tip_rate,
       c.total_pop, c.households, c.commuters_16_over,
       c.car_share, c.transit_share, c.walk_share, c.work_home_share, c.no_car_share,
       c.children_share, c.in_school_share, c.median_income, c.income_per_capita, c.bachelors_rate
FROM ({TRACT_MONTH_AGGREGATE_SQL}) m
JOIN ({CLEAN_CENSUS_SQL}) c ON m.tract_id = c.tract_id
"""

# The published CSV, the loaded table and the round trip all hold the demand rows.
EXPORT_DEMAND_CSV_SQL = BUILD_DEMAND_SQL
REFRESH_DEMAND_SQL = BUILD_DEMAND_SQL
DEMAND_CSV_ROUND_TRIP_SQL = BUILD_DEMAND_SQL

LOADED_ROW_COUNT_SQL = f"SELECT count(*) AS rows_loaded FROM ({BUILD_DEMAND_SQL})"

MATERIALIZE_DASHBOARD_EXTRACT_SQL = f"""
SELECT * FROM ({BUILD_DEMAND_SQL}) WHERE month BETWEEN 1 AND 12 OR month IS NULL
"""

MONTHLY_DEMAND_TOTALS_SQL = f"""
SELECT month, count(*) AS n_rows, count(DISTINCT tract_id) AS n_tracts,
       CAST(sum(trip_count) AS BIGINT) AS trip_count, sum(total_revenue) AS total_revenue
FROM ({BUILD_DEMAND_SQL})
GROUP BY month
"""

DEMAND_MONTH_COVERAGE_SQL = f"""
SELECT tract_id, count(DISTINCT month) AS n_months,
       list_filter(CAST(range(1, 13) AS INTEGER[]), lambda m: NOT list_contains(list(month), m)) AS missing_months
FROM ({BUILD_DEMAND_SQL})
GROUP BY tract_id
"""

# Profile of a table registered as ``demand``.
PROFILE_DEMAND_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(DISTINCT {f.name}) AS n_distinct, "
    f"count(*) - count({f.name}) AS n_null, "
    + (
        "CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value"
        if f.name == "tract_id"
        else f"CAST(min({f.name}) AS DOUBLE) AS min_value, CAST(max({f.name}) AS DOUBLE) AS max_value"
    )
    + " FROM demand"
    for f in DEMAND_SCHEMA.fields
)

PROFILE_DEMAND_EXACT_SQL = f"WITH demand AS ({BUILD_DEMAND_SQL}) {PROFILE_DEMAND_TABLE_SQL}"

# Staged lines split into cleaned text fields: enclosing quotes removed, spaces
# trimmed, '', 'NULL' and 'null' read as NULL.
_STAGED_FIELDS_SQL = """
SELECT file_name, line_no, line,
       line_no <> 1 AND trim(line, ' ') <> '' AS is_data,
       len(string_split(line, ',')) AS n_fields,
       list_transform(string_split(line, ','), lambda f:
         CASE WHEN trim(CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                             THEN f[2:len(f) - 1] ELSE f END, ' ') IN ('', 'NULL', 'null') THEN NULL
              ELSE trim(CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                             THEN f[2:len(f) - 1] ELSE f END, ' ') END) AS v
FROM staged_csv_lines
"""


def _staged_check_sql() -> str:
    checks = ["n_fields = 23"]
    for i, f in enumerate(DEMAND_SCHEMA.fields, start=1):
        v = f"v[{i}]"
        kind = f.dataType.simpleString()
        if f.name == "tract_id":
            checks.append(f"({v} IS NULL OR length({v}) <= 11)")
        elif f.name == "month":
            checks.append(f"({v} IS NULL OR regexp_full_match({v}, '[+-]?[0-9]{{1,2}}'))")
        elif kind == "bigint":
            checks.append(
                f"({v} IS NULL OR (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL))"
            )
        else:
            checks.append(f"({v} IS NULL OR TRY_CAST({v} AS DOUBLE) IS NOT NULL)")
    return " AND ".join(checks)


_STAGED_PARSED_SQL = f"""
SELECT *, is_data AND NOT coalesce({_staged_check_sql()}, false) AS is_bad
FROM ({_STAGED_FIELDS_SQL})
"""

VALIDATE_STAGED_CSV_SQL = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE is_data) AS n_data_lines,
       count(*) FILTER (WHERE is_bad) AS n_bad_lines,
       min(line_no) FILTER (WHERE is_bad) AS first_bad_line,
       count(*) FILTER (WHERE is_bad) = 0 AS loadable
FROM ({_STAGED_PARSED_SQL})
GROUP BY file_name
"""

LOAD_DEMAND_CSV_SQL = f"""
SELECT file_name, line_no,
       {", ".join(
           f"CAST(v[{i}] AS {'VARCHAR' if f.name == 'tract_id' else f.dataType.simpleString().upper().replace('INT', 'INTEGER').replace('BIGINTEGER', 'BIGINT')}) AS {f.name}"
           for i, f in enumerate(DEMAND_SCHEMA.fields, start=1))}
FROM ({_STAGED_PARSED_SQL})
WHERE is_data AND file_name NOT IN (SELECT file_name FROM ({_STAGED_PARSED_SQL}) WHERE is_bad)
"""

TRACT_MONTH_CHANGE_SQL = f"""
WITH monthly AS (
  SELECT tract_id, month, max(trip_count) AS trip_count FROM ({BUILD_DEMAND_SQL}) GROUP BY tract_id, month)
SELECT tract_id, month, trip_count,
       lag(month) OVER w AS previous_month,
       month - lag(month) OVER w AS months_since_previous,
       trip_count - lag(trip_count) OVER w AS trip_change,
       CASE WHEN lag(trip_count) OVER w > 0
            THEN CAST(trip_count AS DOUBLE) / lag(trip_count) OVER w - 1 END AS trip_growth
FROM monthly
WINDOW w AS (PARTITION BY tract_id ORDER BY month)
"""
