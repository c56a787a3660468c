"""Small builders of landed tables for hand-made test cases."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from swellgrade.sources.tables import SCHEMAS

UTC = timezone.utc


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=UTC)


def write_tables(spark, folder: str, **tables) -> str:
    """Write the given tables (lists of tuples) as `<folder>/<name>.parquet`;
    tables not given are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


MODELS = [(3, "GLOBE-13"), (21, "CONT-7"), (37, "ATLAS-10"), (43, "EURO-9"), (46, "HARMO-2"), (84, "SWELL-G")]


def rows_of(df, order=None):
    pdf = df.toPandas()
    if order:
        pdf = pdf.sort_values(order).reset_index(drop=True)
    return pdf


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or a != a) and (b is None or b != b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
