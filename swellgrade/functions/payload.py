"""Typed access to loosely typed JSON payloads through the VARIANT type.

A body is parsed once with `try_parse_json`; casting the variant to a struct
of variant fields keeps each key's presence (SQL NULL when absent, a variant
null when the JSON value is null) and yields NULL when the value is not an
object, so alias priority and object tests need no second parse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from swellgrade.functions.text import ustrip_sql


def struct_of_variants(keys: Iterable[str]) -> str:
    fields = ", ".join(f"`{k}`: variant" for k in dict.fromkeys(keys))
    return f"struct<{fields}>"


def as_object(v: Column, keys: Iterable[str], path: str = "$") -> Column:
    """The variant, or what it has at `path`, as a struct of the given keys; NULL unless it is an object."""
    return F.try_variant_get(v, path, struct_of_variants(keys))


def as_string_array(v: Column) -> Column:
    """Array elements as text: strings give content, numbers their JSON text."""
    return F.try_variant_get(v, "$", "array<string>")


def as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def is_json_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def first_named_string_sql(obj: str, keys: Iterable[str]) -> str:
    """SQL: first key of struct `obj` whose value is a JSON string that is not
    blank after stripping Unicode white space, stripped; NULL if none."""
    whens = []
    for k in keys:
        field = f"{obj}.`{k}`"
        text = ustrip_sql(f"try_variant_get({field}, '$', 'string')")
        whens.append(
            f"WHEN {field} IS NOT NULL AND schema_of_variant({field}) = 'STRING' AND length({text}) > 0 THEN {text}"
        )
    return "CASE " + " ".join(whens) + " END"


def first_named_string(obj: str, keys: Iterable[str]) -> Column:
    return F.expr(first_named_string_sql(obj, keys))
