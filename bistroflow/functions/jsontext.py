"""Strict JSON typing of text columns, without Python.

``try_parse_json`` alone accepts a valid value followed by trailing text.
To insist that the whole text is exactly one JSON value, the text is parsed
inside a two-element array together with its own SHA-256 digest: the parse
only yields the digest as the second element when nothing followed the
value.  Members are then typed from ``schema_of_variant``, so a JSON string
``"45"`` and a JSON number ``45`` stay distinguishable.

Duplicate keys keep the last value when the session allows them
(``spark.sql.variant.allowDuplicateKeys``, set by :func:`enable_duplicate_keys`).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bistroflow.functions.text import TRIM_PATTERN, WHITESPACE_CLASS, trim_ws

INTEGER_SCHEMAS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Integer text: optional sign and ASCII digits, with white space around.
INTEGER_TEXT = f"^[{WHITESPACE_CLASS}]*[+-]?[0-9]+[{WHITESPACE_CLASS}]*$"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let JSON objects with repeated keys parse, the last value winning."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def single_json_value(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else NULL.

    JSON ``null`` gives a variant null (schema ``VOID``), not a SQL NULL.
    """
    digest = F.sha2(text, 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "string") == digest,
        F.variant_get(wrapped, "$[0]", "variant"),
    )


def variant_schema(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """True when the variant holds a JSON object (NULL-safe: false otherwise)."""
    return F.coalesce(variant_schema(value).startswith("OBJECT"), F.lit(False))


def member(obj: Column, name: str) -> Column:
    """Variant of member ``name``; SQL NULL when it is missing."""
    return F.variant_get(obj, f"$.{name}", "variant")


def is_present(value: Column) -> Column:
    """A member that exists and is not JSON null."""
    schema = variant_schema(value)
    return schema.isNotNull() & (schema != "VOID")


def string_member(value: Column) -> tuple[Column, Column]:
    """(text, failed) for a member that must be a JSON string."""
    schema = variant_schema(value)
    text = F.when(schema == "STRING", F.variant_get(value, "$", "string"))
    return text, is_present(value) & (schema != "STRING")


def integer_member(value: Column, target: str) -> tuple[Column, Column]:
    """(number, failed) for a member that must be an integer.

    Accepted: a JSON integer, or a JSON string holding an integer after
    trimming white space.  Fractions, booleans, other text and values out of
    the target type's range fail.
    """
    schema = variant_schema(value)
    text = F.variant_get(value, "$", "string")
    integer_literal = schema.isin(*INTEGER_SCHEMAS) | (
        schema.startswith("DECIMAL(") & schema.endswith(",0)")
    )
    trimmed = trim_ws(text)
    integer_text = (schema == "STRING") & trimmed.rlike(r"^[+-]?[0-9]+$")
    number = F.when(integer_literal | integer_text, trimmed.try_cast(target))
    return number, is_present(value) & number.isNull()


def string_value(tag: Column, text: Column) -> tuple[Column, Column]:
    """(text, failed) from a member's type tag and text; it must be a JSON string."""
    present = tag.isNotNull() & (tag != "VOID")
    return F.when(tag == "STRING", text), present & (tag != "STRING")


def integer_value(tag: Column, text: Column, target: str) -> tuple[Column, Column]:
    """(number, failed) from a member's type tag and text; see :func:`integer_member`."""
    present = tag.isNotNull() & (tag != "VOID")
    integer_literal = tag.isin(*INTEGER_SCHEMAS) | (tag.startswith("DECIMAL(") & tag.endswith(",0)"))
    number = (
        F.when(integer_literal, text.try_cast(target))
        .when((tag == "STRING") & text.rlike(INTEGER_TEXT), trim_ws(text).try_cast(target))
    )
    return number, present & number.isNull()


def _raw(pattern: str) -> str:
    """A regular expression as a raw Spark SQL string literal."""
    return "r'" + pattern.replace("'", "\\'") + "'"


def string_value_sql(tag: str, text: str) -> str:
    """SQL for a member that must be a JSON string, given its type tag and text columns."""
    return f"CASE WHEN {tag} = 'STRING' THEN {text} END"


def integer_value_sql(tag: str, text: str, target: str) -> str:
    """SQL for a member that must be an integer (see :func:`integer_member`)."""
    tags = ", ".join(f"'{t}'" for t in INTEGER_SCHEMAS)
    trim = f"regexp_replace({text}, {_raw(TRIM_PATTERN)}, '')"
    return (
        f"CASE WHEN {tag} IN ({tags}) OR (startswith({tag}, 'DECIMAL(') AND endswith({tag}, ',0)')) "
        f"THEN try_cast({text} AS {target}) "
        f"WHEN {tag} = 'STRING' AND {text} RLIKE {_raw(INTEGER_TEXT)} THEN try_cast({trim} AS {target}) END"
    )
