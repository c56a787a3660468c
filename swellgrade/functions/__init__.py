"""Column expressions shared by the operators (all Spark built-ins)."""

from swellgrade.functions.text import file_stem, is_decimal_text, is_nan_text, spot_id_from_url, ustrip
from swellgrade.functions.timecols import (
    epoch_seconds,
    local_to_utc,
    ntz_from_epoch_micros,
    ts_from_seconds,
    utc_to_local,
)

__all__ = [
    "epoch_seconds",
    "file_stem",
    "is_decimal_text",
    "is_nan_text",
    "local_to_utc",
    "ntz_from_epoch_micros",
    "spot_id_from_url",
    "ts_from_seconds",
    "ustrip",
    "utc_to_local",
]
