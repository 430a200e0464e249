"""Column builders shared by the jobs.

Every function returns a native Spark expression, so the work stays inside
whole-stage code generation. Spark 4 runs in ANSI mode by default, where a bad
cast or a division by zero raises; these helpers use ``try_*`` forms and guards
so that such rows become NULL and are then filtered, whatever the filter order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobility.schemas import TRACT_ID_WIDTH

# Largest tract number that fits in an 11-digit id.
MAX_TRACT_NUMBER = 10**TRACT_ID_WIDTH - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double when the denominator is > 0, else NULL."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den > 0, F.try_divide(num, den))


def utc_month(ts: Column | str) -> Column:
    """Calendar month 1-12 of a timestamp in UTC, whatever the session time zone."""
    return F.month(F.to_utc_timestamp(_col(ts), F.current_timezone())).cast("int")


def utc_instant(value: Column, data_type: T.DataType) -> Column:
    """A timestamp column as an instant; wall-clock times without a zone are read as UTC."""
    if isinstance(data_type, T.TimestampNTZType):
        seconds = F.date_part(F.lit("SECOND"), value)
        parts = (F.year(value), F.month(value), F.dayofmonth(value), F.hour(value), F.minute(value), seconds)
        return F.make_timestamp(*parts, F.lit("UTC"))
    return value


def tract_number(value: Column, data_type: T.DataType) -> Column:
    """A raw tract id as a long; text and whole doubles are accepted, anything else is NULL."""
    if isinstance(data_type, T.IntegralType):
        return value.cast("long")
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        whole = F.when(value == F.floor(value), value)
        return whole.try_cast("decimal(20,0)").try_cast("long")
    text = F.trim(value.cast("string"))
    # '17031010100.0' is a whole number written with a fraction; strip it first.
    text = F.regexp_replace(text, r"\.0*$", "")
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))


def tract_id_from_number(number: Column, width: int = TRACT_ID_WIDTH) -> Column:
    """The number written with exactly ``width`` digits and leading zeros, NULL outside [0, 10^width)."""
    return F.when(
        number.between(F.lit(0), F.lit(10**width - 1)),
        F.lpad(number.cast("string"), width, "0"),
    )


# The census id is the trailing 11-digit run of geo_id; Java's `$` also accepts a
# final line break, as the cleaning rules require.
GEO_ID_TRACT_PATTERN = r"(\d{11})$"


def tract_id_from_geo_id(geo_id: Column | str) -> Column:
    """The last 11 characters of ``geo_id`` when they are all digits at its end, else ''."""
    return F.regexp_extract(_col(geo_id).cast("string"), GEO_ID_TRACT_PATTERN, 1)


def log_offset(value: Column | str, offset: float = 0.01, base: float = 10.0) -> Column:
    """``log_base(value + offset)``, computed per row; base 10 by default."""
    shifted = _col(value) + F.lit(offset)
    if base == 10.0:
        return F.log10(shifted)
    return F.log(float(base), shifted)


def fixed_bin(value: Column | str, size: float, origin: float = 0.0) -> Column:
    """Index of the left-closed bin of width ``size`` from ``origin`` holding ``value``.

    The quotient is rounded to nine places before flooring, so 0.15 / 0.05 lands
    in bin 3 rather than 2 as plain doubles would give.
    """
    quotient = (_col(value) - F.lit(origin)) / F.lit(size)
    return F.floor(F.round(quotient, 9)).cast("long")


def in_range_or_null(value: Column | str, low, high) -> Column:
    """True when ``value`` lies in [low, high] or is NULL."""
    c = _col(value)
    return c.between(low, high) | c.isNull()


def fails(test: Column) -> Column:
    """True when a rule's test is false or NULL."""
    return ~F.coalesce(test, F.lit(False))
