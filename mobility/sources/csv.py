"""The demand CSV hand-off: one sorted file out, a strict typed load back in.

The load follows warehouse-style rules: comma separated, first line a header,
blank lines skipped, one pair of enclosing double quotes removed, spaces
trimmed, and the tokens '', 'NULL' and 'null' read as NULL. A line is bad when
it has the wrong number of fields or a value that does not fit its column;
a file with any bad line loads nothing. Lines are parsed with Spark's own
string functions, one pass per line, so files of any size split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobility.schemas import DEMAND_SCHEMA, TRACT_ID_WIDTH

# Field values read as NULL by the strict load.
NULL_TOKENS = ("", "NULL", "null")

# Column-specific limits of the typed table.
TEXT_MAX_LENGTH = {"tract_id": TRACT_ID_WIDTH}
SMALL_INT_DIGITS = {"month": 2}


def export_single_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> str:
    """Replaces ``path`` with one CSV part file of ``df``, sorted, with a header; NULL as empty.

    One task sorts and writes every row (spilling to disk as needed), which is
    what makes the single file's order certain; use it for aggregated tables
    such as demand, never for raw trips. Returns the part file's URI and fails
    unless exactly one part file was written.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .csv(path)
    )
    parts = [f for f in df.sparkSession.read.text(path).inputFiles() if "/part-" in f]
    if len(parts) != 1:
        raise RuntimeError(f"expected exactly one CSV part file in {path}, found {len(parts)}")
    return parts[0]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (file_name, line_no, line), with exact 1-based line numbers.

    Large files are read in blocks by many tasks. A line's number is its index
    within its block plus the lines of the file's earlier blocks, which come
    from a per-block count (one row per block).
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    ).drop("_lines")
    return raw.join(blocks, on=["file_name", "_block"], how="inner").select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "line",
    )


def _unquote_trim(raw: Column) -> Column:
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    unquoted = F.when(quoted, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
    value = F.trim(unquoted)
    return F.when(~value.isin(*NULL_TOKENS), value)


def _kind(field: T.StructField) -> str:
    if isinstance(field.dataType, T.StringType):
        return "text"
    if isinstance(field.dataType, T.IntegerType) and field.name in SMALL_INT_DIGITS:
        return "small_int"
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        return "integer"
    return "number"


def _all_fields(fields: Column, positions: list[int], test) -> Column:
    """True when ``test`` holds for every field at ``positions`` (NULL fields pass)."""
    if not positions:
        return F.lit(True)
    return F.forall(
        F.array(*[F.lit(p) for p in positions]),
        lambda p: F.get(fields, p).isNull() | test(F.get(fields, p)),
    )


# A decimal number, or what Spark writes for values that aren't finite.
NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"


def _line_is_valid(fields: Column, schema: T.StructType) -> Column:
    """Whether a line's cleaned fields fit the schema: field count, id length, month, numbers.

    Fields of one kind are checked together by one array predicate, which keeps
    the generated code small however many columns the table has.
    """
    kinds = {}
    for i, field in enumerate(schema.fields):
        kinds.setdefault(_kind(field), []).append(i)
    valid = F.size(fields) == F.lit(len(schema.fields))
    for i, field in enumerate(schema.fields):
        limit = TEXT_MAX_LENGTH.get(field.name)
        if limit is not None:
            valid = valid & _all_fields(fields, [i], lambda v, n=limit: F.length(v) <= n)
        digits = SMALL_INT_DIGITS.get(field.name)
        if digits is not None and _kind(field) == "small_int":
            valid = valid & _all_fields(fields, [i], lambda v, d=digits: v.rlike(rf"^[+-]?[0-9]{{1,{d}}}$"))
    valid = valid & _all_fields(
        fields,
        kinds.get("integer", []),
        lambda v: v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull(),
    )
    valid = valid & _all_fields(
        fields, kinds.get("number", []), lambda v: v.rlike(NUMBER)
    )
    return valid


def parse_demand_lines(lines: DataFrame, schema: T.StructType = DEMAND_SCHEMA) -> DataFrame:
    """Classifies and types staged lines (file_name, line_no, line).

    Adds ``is_data`` (not the header line 1, not blank), ``is_bad`` (a data line
    that fails a rule) and one typed column per schema field. The line is split
    and its fields cleaned once, as an array, before the checks read it.
    """
    parsed = lines.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        ((F.col("line_no") != 1) & (F.trim(F.col("line")) != "")).alias("is_data"),
        F.transform(F.split(F.col("line"), ",", -1), _unquote_trim).alias("_fields"),
    )
    fields = F.col("_fields")
    return parsed.select(
        "file_name",
        "line_no",
        "is_data",
        (F.col("is_data") & ~_line_is_valid(fields, schema)).alias("is_bad"),
        *[
            F.get(fields, i).try_cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema.fields)
        ],
    )


def validate_staged_csv(lines: DataFrame, schema: T.StructType = DEMAND_SCHEMA) -> DataFrame:
    """Per file: lines, data lines, bad lines, the first bad line and whether it can load."""
    parsed = parse_demand_lines(lines, schema)
    return (
        parsed.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if("is_data").alias("n_data_lines"),
            F.count_if("is_bad").alias("n_bad_lines"),
            F.min(F.when(F.col("is_bad"), F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("loadable", F.col("n_bad_lines") == 0)
    )


def _bad_line_counts(parsed: DataFrame) -> DataFrame:
    # Aggregating the flag (rather than filtering on it) keeps the parse in one
    # projection: a filter on the flag would be pushed below the projection and
    # re-evaluate the field split once per check.
    return parsed.groupBy("file_name").agg(F.count_if("is_bad").alias("n_bad_lines"))


def loadable_demand_rows(lines: DataFrame, schema: T.StructType = DEMAND_SCHEMA) -> DataFrame:
    """Typed data lines of every file without a bad line, with file_name and line_no.

    Bad lines are counted per file (partially in each task) and only files
    with none are kept, through a semi join on the file name, so no file is
    ever gathered into one task.
    """
    parsed = parse_demand_lines(lines, schema)
    good_files = _bad_line_counts(parsed).where(F.col("n_bad_lines") == 0).select("file_name")
    return (
        parsed.where(F.col("is_data"))
        .join(good_files, on="file_name", how="left_semi")
        .select("file_name", "line_no", *schema.fieldNames())
    )


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType = DEMAND_SCHEMA) -> DataFrame:
    """Reads CSV files with the strict rules; raises if any line is bad.

    Returns the typed rows with file_name and line_no.
    """
    parsed = parse_demand_lines(read_text_lines(spark, path), schema)
    bad = _bad_line_counts(parsed).where(F.col("n_bad_lines") > 0).limit(1).collect()
    if bad:
        raise ValueError(f"{bad[0]['n_bad_lines']} bad CSV line(s) in {bad[0]['file_name']}")
    return parsed.where(F.col("is_data")).select("file_name", "line_no", *schema.fieldNames())
