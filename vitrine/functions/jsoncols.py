"""Expressions over landed JSON text.

Elements are parsed once into ``VARIANT`` with ``try_parse_json``; fields are then read with
``try_variant_get``, which gives null instead of failing on a wrong shape. ``has_key`` tells an
absent key from one set to JSON null, which ``from_json`` would merge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("object", "list", "null", "string", "other", "invalid")


def parse(element: str = "element") -> Column:
    return F.expr(f"try_parse_json({element})")


def kind(element: str = "element", parsed: str = "v") -> Column:
    """'object', 'list', 'null', 'string', 'other' or 'invalid', from the parse and first character."""
    first = F.substring(F.ltrim(F.regexp_replace(F.col(element), r"^[\t\n\r ]+", "")), 1, 1)
    return (
        F.when(F.col(parsed).isNull(), F.lit("invalid"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("list"))
        .when(first == '"', F.lit("string"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("other"))
    )


def get(variant: str, path: str, type_: str) -> Column:
    """Typed field at a JSON path, null when absent, null or of another shape."""
    return F.expr(f"try_variant_get({variant}, '{path}', '{type_}')")


def has_key(variant: str, path: str) -> Column:
    """True when the key at ``path`` exists, even if its value is JSON null."""
    return F.expr(f"variant_get({variant}, '{path}', 'variant')").isNotNull()


def is_object(variant: str, path: str) -> Column:
    return F.expr(f"coalesce(startswith(schema_of_variant(variant_get({variant}, '{path}', 'variant')), 'OBJECT'), false)")


def string_value(variant: str) -> Column:
    return get(variant, "$", "string")
