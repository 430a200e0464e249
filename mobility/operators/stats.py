"""Summaries over marks: trend lines, box plots and column profiles.

All of them are aggregates that combine partially per task. The exact box
summary ranks values with a global sort instead of gathering a group into one
task, so a bin holding a large share of the marks is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobility.session import checkpoint_root

# The three quartiles of a box plot.
QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))

# Whiskers reach the farthest values within 1.5 interquartile ranges (Tukey).
WHISKER_IQR = 1.5


def trend_columns(y: Column | str, x: Column | str) -> list[Column]:
    """Least-squares fit of y on x with intercept: n, slope, intercept, r2.

    Pairs with a NULL are skipped. Slope, intercept and r2 are NULL for fewer
    than two points or a constant x; r2 is 1 for a constant y.
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    return [
        F.regr_count(y, x).cast("long").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    ]


def linear_trend(marks: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """The trend line of ``y`` on ``x`` over ``marks``, per ``by`` group (one row if none)."""
    if by:
        return marks.groupBy(*by).agg(*trend_columns(y, x))
    return marks.agg(*trend_columns(y, x))


def linear_trends(marks: DataFrame, x: str, ys: Sequence[str]) -> DataFrame:
    """One trend row per y measure, all fitted in a single pass over ``marks``."""
    aggs = []
    for i, y in enumerate(ys):
        n, slope, intercept, r2 = trend_columns(y, x)
        aggs += [
            n.alias(f"n_{i}"),
            slope.alias(f"slope_{i}"),
            intercept.alias(f"intercept_{i}"),
            r2.alias(f"r2_{i}"),
        ]
    fitted = marks.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(y).alias("y_measure"),
                F.col(f"n_{i}").alias("n"),
                F.col(f"slope_{i}").alias("slope"),
                F.col(f"intercept_{i}").alias("intercept"),
                F.col(f"r2_{i}").alias("r2"),
            )
            for i, y in enumerate(ys)
        ]
    )
    return fitted.select(F.inline(rows))


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on group keys with NULL equal to NULL, keeping one copy of each key."""
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = None
    for k in keys:
        test = left[k].eqNullSafe(renamed[f"_r_{k}"])
        condition = test if condition is None else condition & test
    joined = left.join(renamed, condition, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def rank_within_groups(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Adds ``pos``, the 0-based rank of ``value`` within its ``by`` group (ties in any order).

    A global sort range-partitions the rows, so even one large group is spread
    over many tasks. Each row then gets a position from its partition's running
    id plus the number of the group's rows in earlier partitions; those offsets
    come from a per-(group, partition) count, a table no larger than the number
    of partitions plus groups. The sorted rows are checkpointed so that the ids
    are read from one fixed copy.
    """
    by = list(by)
    ordered = values.orderBy(*by, value).select(
        *by,
        value,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    checkpoint_root(values.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    pieces = ordered.groupBy(*by, "_part").agg(
        F.count(F.lit(1)).alias("_piece_rows"), F.min("_row").alias("_piece_start")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pieces = pieces.withColumn(
        "_offset", F.coalesce(F.sum("_piece_rows").over(earlier), F.lit(0))
    ).drop("_piece_rows")
    return _join_groups(ordered, pieces, [*by, "_part"]).select(
        *by,
        value,
        (F.col("_offset") + F.col("_row") - F.col("_piece_start")).alias("pos"),
    )


def box_summary(marks: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Exact box plot per group: n, mean, interpolated quartiles, whiskers and outlier count.

    Quartiles interpolate linearly between sorted values at position
    (n - 1) * p. Whiskers are the most extreme values inside 1.5 IQR of the
    quartiles; values beyond are outliers. NULL values are ignored.
    """
    by = list(by)
    if not by:
        # One summary over all marks: group them under a constant key, dropped at the end.
        summary = box_summary(marks.withColumn("_all", F.lit(0)), value, ["_all"])
        return summary.drop("_all")
    values = marks.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("v"))
    # The values feed three aggregations run as separate jobs; checkpointing
    # them once keeps the plan that produced the marks from running three times.
    checkpoint_root(marks.sparkSession)
    values = values.checkpoint(eager=True)
    stats = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"))

    # Each quartile interpolates between the values at positions floor(h) and
    # ceil(h), h = (n - 1) * p; those are picked from the ranked rows with
    # conditional aggregates, one pass per group key.
    ranked = _join_groups(rank_within_groups(values, by, "v"), stats, by)
    picks = []
    for name, p in QUARTILES:
        h = (F.col("n") - 1) * F.lit(p)
        picks.append(F.max(F.when(F.col("pos") == F.floor(h), F.col("v"))).alias(f"_{name}_lo"))
        picks.append(F.max(F.when(F.col("pos") == F.ceil(h), F.col("v"))).alias(f"_{name}_hi"))
    picked = ranked.groupBy(*by).agg(F.first("n").alias("n"), F.first("mean").alias("mean"), *picks)

    def quantile(name: str, p: float) -> Column:
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        return lo + (h - F.floor(h)) * (hi - lo)

    quartiles = picked.select(*by, "n", "mean", *[quantile(name, p).alias(name) for name, p in QUARTILES])
    fenced = quartiles.withColumns(
        {
            "_low": F.col("q1") - F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1")),
            "_high": F.col("q3") + F.lit(WHISKER_IQR) * (F.col("q3") - F.col("q1")),
        }
    )
    fences = fenced.select(*by, "_low", "_high")
    inside_low = F.col("v") >= F.col("_low")
    inside_high = F.col("v") <= F.col("_high")
    whiskers = (
        _join_groups(values, fences, by)
        .groupBy(*by)
        .agg(
            F.min(F.when(inside_low, F.col("v"))).alias("lower_whisker"),
            F.max(F.when(inside_high, F.col("v"))).alias("upper_whisker"),
            F.count_if(~(inside_low & inside_high)).alias("n_outliers"),
        )
    )
    return _join_groups(fenced, whiskers, by).select(
        *by,
        F.col("n").cast("long").alias("n"),
        "mean",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def approx_box_summary(
    marks: DataFrame, value: str, by: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Exact n and mean with sketch-based quartiles, for groups too large to rank.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partially; its rank error is at most n / ``accuracy``.
    """
    by = list(by)
    v = F.col(value).cast("double")
    quartiles = F.percentile_approx(v, [p for _, p in QUARTILES], accuracy)
    return (
        marks.where(v.isNotNull())
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), quartiles.alias("_q"))
        .select(
            *by,
            "n",
            "mean",
            *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)],
        )
    )


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("n_distinct", T.LongType()),
        T.StructField("n_null", T.LongType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
    ]
)


def _numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.NumericType)


def _floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def _profile_text(df: DataFrame, name: str) -> Column:
    # Floating values are told apart by number, so NaN and -0.0 group as Spark
    # compares them; other values by their exact text.
    if _floating(df, name):
        return F.lit(None).cast("string")
    return F.col(name).cast("string")


def _profile_number(df: DataFrame, name: str) -> Column:
    if _numeric(df, name):
        return F.col(name).cast("double")
    return F.lit(None).cast("double")


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Per column: distinct non-NULL values, NULLs, and numeric range as double.

    Columns are unpivoted to (column_name, value) pairs so one aggregation
    profiles them all. The exact count first groups by (column, value), which
    combines partially in every task; the estimate uses a HyperLogLog++ sketch
    per column instead. NaN is one value and sorts above every number; text
    columns get no range.
    """
    columns = list(columns or df.columns)
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                _profile_text(df, name).alias("text"),
                _profile_number(df, name).alias("num"),
                F.col(name).isNull().alias("is_null"),
            )
            for name in columns
        ]
    )
    long_form = df.select(F.inline(pairs))
    if exact:
        distinct_values = long_form.groupBy("column_name", "num", "text", "is_null").agg(
            F.count(F.lit(1)).alias("_rows")
        )
        profile = distinct_values.groupBy("column_name").agg(
            F.count_if(~F.col("is_null")).alias("n_distinct"),
            F.coalesce(F.sum(F.when(F.col("is_null"), F.col("_rows"))), F.lit(0)).alias("n_null"),
            F.min("num").alias("min_value"),
            F.max("num").alias("max_value"),
        )
    else:
        key = F.when(~F.col("is_null"), F.struct("num", "text"))
        profile = long_form.groupBy("column_name").agg(
            F.approx_count_distinct(key, 0.01).alias("n_distinct"),
            F.count_if(F.col("is_null")).alias("n_null"),
            F.min("num").alias("min_value"),
            F.max("num").alias("max_value"),
        )
    return profile.select(
        "column_name",
        F.col("n_distinct").cast("long"),
        F.col("n_null").cast("long"),
        "min_value",
        "max_value",
    )


@dataclass(frozen=True)
class LinearModel:
    """A least-squares model of one column by several others, around their means."""

    mean: float
    means: dict[str, float]
    coefficients: dict[str, float]

    @property
    def intercept(self) -> float:
        return self.mean - sum(self.coefficients[x] * self.means[x] for x in self.means)

    def predicted(self) -> Column:
        """The model's value for a row."""
        return sum(((F.col(x) - F.lit(self.means[x])) * F.lit(b) for x, b in self.coefficients.items()), F.lit(self.mean))


def linear_model(marks: DataFrame, y: str, xs: Sequence[str]) -> LinearModel:
    """Least squares with an intercept over the rows without NULLs in ``y`` and ``xs``.

    Spark sums up the covariances; only those reach the driver. Where columns are constant or
    depend on each other, the smallest coefficients (of scaled columns) that fit are taken.
    """
    names = [*xs, y]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    found = marks.dropna(subset=names).agg(
        *[F.coalesce(F.avg(c), F.lit(0.0)) for c in names], *[F.coalesce(F.covar_pop(a, b), F.lit(0.0)) for a, b in pairs]
    ).first()
    means, covariance = dict(zip(names, found)), np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, found[len(names) :]):
        covariance[names.index(a), names.index(b)] = covariance[names.index(b), names.index(a)] = value
    spread = np.sqrt(np.diag(covariance)[:-1])
    # A constant column keeps some rounding noise.
    varies = spread > 1e-12 * np.abs([means[x] for x in xs])
    scale = np.where(varies, spread, 1.0)
    scaled = covariance[:-1, :-1] / np.outer(scale, scale) * np.outer(varies, varies)
    weights = np.linalg.pinv(scaled, rcond=1e-11, hermitian=True) @ (covariance[:-1, -1] / scale * varies) / scale
    return LinearModel(means[y], {x: means[x] for x in xs}, dict(zip(xs, weights.tolist())))
