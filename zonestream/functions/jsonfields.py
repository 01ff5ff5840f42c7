"""Typed access to JSON fields through Spark's VARIANT type.

Bodies are parsed with ``try_parse_json`` (null for text that is not JSON).  ``schema_of_variant`` then tells a JSON string from a number, so a
device id written as a number, or a coordinate written as ``true``, is
rejected instead of being silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse(body: Column) -> Column:
    """The body as a VARIANT, or null unless it is one JSON value and nothing else.

    The parser stops after the first value, so the body is parsed as the only
    element of an array and as a field's value: text after the value breaks one
    or the other.  Where an object repeats a key, its last value counts, if the
    session allows that (:func:`with_repeated_keys`), else the body counts as broken.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    held = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when(alone, F.try_variant_get(held, "$.v", "variant"))


def with_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the frame's session read JSON objects that repeat a key, which is valid JSON."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def vtype(v: Column) -> Column:
    """JSON type name of a variant value ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID' ...)."""
    return F.schema_of_variant(v)


def field(v: Column, key: str) -> Column:
    """The variant value under ``key`` (SQL null when absent, VOID when JSON null)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def field_type(v: Column, key: str) -> Column:
    return vtype(field(v, key))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def string_field(v: Column, key: str) -> Column:
    """The field as text when it is a JSON string, else null."""
    return F.when(field_type(v, key) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def number_field(v: Column, key: str, text_allowed: bool = True) -> Column:
    """The field as DOUBLE when it is a JSON number (or, if ``text_allowed``, a
    JSON string holding a decimal number), else null."""
    t = field_type(v, key)
    as_number = F.when(t.rlike(NUMERIC_TYPES), F.try_variant_get(v, f"$.{key}", "double"))
    if not text_allowed:
        return as_number
    text = F.try_variant_get(v, f"$.{key}", "string")
    as_text = F.when((t == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.coalesce(as_number, as_text)

