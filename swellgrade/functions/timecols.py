"""Time-zone arithmetic that does not depend on the session time zone.

Instants are `timestamp` columns; wall-clock times are `timestamp_ntz`.
Casting between the two uses the session zone, which belongs to whoever runs
the job, so conversions go through epoch micros and explicit zone rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def ts_from_seconds(secs: Column) -> Column:
    """Instant from epoch seconds; NULL outside the representable range."""
    ok = (secs >= F.lit(MIN_EPOCH_SECONDS)) & (secs <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(ok, F.timestamp_seconds(secs))


def ntz_from_epoch_micros(micros: Column) -> Column:
    """Wall-clock time in UTC (timestamp_ntz) of an epoch-micros value."""
    rem = F.pmod(micros, F.lit(DAY_MICROS))
    days = ((micros - rem) / F.lit(DAY_MICROS)).cast("int")
    return F.timestamp_add("MICROSECOND", rem, F.date_from_unix_date(days).cast("timestamp_ntz"))


def epoch_micros_from_ntz(ntz: Column) -> Column:
    """Epoch micros of a wall-clock time read as UTC."""
    day = ntz.cast("date")
    return F.unix_date(day).cast("bigint") * F.lit(DAY_MICROS) + F.timestamp_diff(
        "MICROSECOND", day.cast("timestamp_ntz"), ntz
    )


def utc_to_local(ts: Column, zone: Column) -> Column:
    """Wall-clock time of an instant in a zone (two instants may share one)."""
    return F.convert_timezone(F.lit("UTC"), zone, ntz_from_epoch_micros(F.unix_micros(ts)))


def local_to_utc(local: Column, zone: Column) -> Column:
    """Instant of a wall-clock time in a zone.

    A time in a spring-forward gap is read with the offset before the change;
    a repeated autumn time is read as the earlier instant.
    """
    utc_wall = F.convert_timezone(zone, F.lit("UTC"), local)
    return F.timestamp_micros(epoch_micros_from_ntz(utc_wall))


def utc_literal(text: str) -> Column:
    """Instant of a 'YYYY-MM-DD HH:MM:SS[.ffffff]' text read as UTC."""
    return F.lit(text.strip() + "Z").cast("timestamp")
