"""Column builders: ratios, bins, logs and tract id formatting."""

from mobility.functions.columns import (
    fails,
    fixed_bin,
    in_range_or_null,
    log_offset,
    safe_ratio,
    tract_id_from_geo_id,
    tract_id_from_number,
    tract_number,
    utc_instant,
    utc_month,
)

__all__ = [
    "fails",
    "fixed_bin",
    "in_range_or_null",
    "log_offset",
    "safe_ratio",
    "tract_id_from_geo_id",
    "tract_id_from_number",
    "tract_number",
    "utc_instant",
    "utc_month",
]
