"""String expressions: spot ids, Unicode stripping, numeric-text tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with optional point and
# fraction (or a leading point), optional exponent, surrounding white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NAN_PATTERN = r"^\s*[+-]?[nN][aA][nN]\s*$"
# Unicode white space (as Python's str.strip sees it) at either end.
_USTRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def ustrip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, r'{_USTRIP_PATTERN}', '')"


def is_decimal_sql(expr: str) -> str:
    return f"({expr} RLIKE r'{DECIMAL_PATTERN}')"


def is_nan_sql(expr: str) -> str:
    return f"({expr} RLIKE r'{NAN_PATTERN}')"


def spot_id_from_url(url: Column) -> Column:
    """Spot id of a registry URL: trailing '/' removed, then the last segment.

    No validation: a query string stays part of the id, case is kept.
    """
    return F.substring_index(F.regexp_replace(url, "/+$", ""), "/", -1)


def ustrip(s: Column) -> Column:
    """Strip Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(s, _USTRIP_PATTERN, "")


def is_decimal_text(s: Column) -> Column:
    """True when the text is a plain decimal number (no 'd' suffix, no '_')."""
    return s.rlike(DECIMAL_PATTERN)


def is_nan_text(s: Column) -> Column:
    return s.rlike(NAN_PATTERN)


def file_stem(spot_name: Column) -> Column:
    """Result name of a spot: 'forecast_' + lower-cased name, spaces to '_'."""
    return F.concat(F.lit("forecast_"), F.replace(F.lower(spot_name), F.lit(" "), F.lit("_")))
