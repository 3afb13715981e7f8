"""Typed reading of landed JSON Lines profile exports and offer events.

Profiles arrive as one JSON object per line.  The reader never infers a
schema: every line is typed against the fixed profile fields, and a field
whose JSON type is wrong becomes NULL *and* adds ``bad_type:<field>`` to the
line's ``parse_errors``, so later defaults cannot silently paper over it.
A line that is not a JSON object gets ``["not_object"]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.jsontext import (
    integer_value_sql,
    is_object,
    is_present,
    member,
    single_json_value,
    string_value_sql,
)

# Profile fields in output order, with their types.
PROFILE_FIELDS: dict[str, str] = {
    "customer_id": "bigint",
    "name": "string",
    "email": "string",
    "favorite_dish": "string",
    "days_since_visit": "int",
    "visit_count": "int",
    "segment": "string",
}
PROFILE_COLUMNS = list(PROFILE_FIELDS)
NOT_OBJECT = "not_object"
CUSTOMER_NOT_OBJECT = "customer_not_object"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def type_profile_object(df: DataFrame, obj_col: str, base_errors: Column) -> DataFrame:
    """Add typed profile columns and ``parse_errors`` from a variant column.

    ``obj_col`` holds the profile object or NULL (then every field is NULL);
    ``base_errors`` are errors found before typing (such as ``not_object``).
    Typing runs in narrow steps (member, then its JSON type tag and text,
    then the typed value), so each expression stays small and the type tag
    of a member is computed once.  The steps are written as SQL expression
    text, which builds the projection in one call per step.
    """
    keep = [_quoted(c) for c in df.columns if c != obj_col]
    staged = df.withColumn("_base", base_errors).selectExpr(
        *keep,
        "_base",
        *[f"variant_get({_quoted(obj_col)}, '$.{f}', 'variant') AS _m_{f}" for f in PROFILE_FIELDS],
    )
    staged = staged.selectExpr(
        *keep,
        "_base",
        *[f"schema_of_variant(_m_{f}) AS _t_{f}" for f in PROFILE_FIELDS],
        *[f"variant_get(_m_{f}, '$', 'string') AS _s_{f}" for f in PROFILE_FIELDS],
    )
    values = []
    for field, kind in PROFILE_FIELDS.items():
        expr = string_value_sql(f"_t_{field}", f"_s_{field}") if kind == "string" else integer_value_sql(
            f"_t_{field}", f"_s_{field}", kind
        )
        values.append(f"{expr} AS {field}")
    typed = staged.selectExpr(*keep, "_base", *[f"_t_{f}" for f in PROFILE_FIELDS], *values)
    failed = ", ".join(
        f"CASE WHEN {field} IS NULL AND _t_{field} IS NOT NULL AND _t_{field} <> 'VOID' THEN 'bad_type:{field}' END"
        for field in PROFILE_FIELDS
    )
    return typed.selectExpr(
        *keep,
        *PROFILE_FIELDS,
        f"array_sort(concat(_base, array_compact(array({failed})))) AS parse_errors",
    )


def parse_profile_lines(docs: DataFrame, payload: str = "payload") -> DataFrame:
    """Type each line of ``docs``; all other columns are kept alongside."""
    stage = docs.withColumn("_json", single_json_value(F.col(payload)))
    stage = stage.withColumn("_is_obj", is_object(F.col("_json")))
    stage = stage.withColumn("_obj", F.when(F.col("_is_obj"), F.col("_json"))).drop("_json")
    base = F.when(F.col("_is_obj"), F.array().cast("array<string>")).otherwise(F.array(F.lit(NOT_OBJECT)))
    return type_profile_object(stage, "_obj", base).drop("_is_obj")


def distinct_lines(docs: DataFrame) -> DataFrame:
    """One row per ``(object_key, line_no)``; repeated deliveries are exact copies."""
    return docs.dropDuplicates(["object_key", "line_no"])


def read_profiles(profile_docs: DataFrame) -> DataFrame:
    """Distinct landed lines typed as profiles.

    Columns: ``object_key, line_no, landed_at, payload``, the profile fields
    and ``parse_errors``.
    """
    return parse_profile_lines(distinct_lines(profile_docs))


def parse_offer_text(events: DataFrame, text: str = "input_text") -> DataFrame:
    """Type the ``customer`` object held in an offer event's JSON text.

    NULL text reads as ``{}``.  Text that is not a JSON object gives
    ``["not_object"]``; a ``customer`` member that is present, not null and
    not an object gives ``["customer_not_object"]``; an absent or null
    customer is an empty profile without errors.
    """
    stage = events.withColumn("_json", single_json_value(F.coalesce(F.col(text), F.lit("{}"))))
    stage = stage.withColumn("_is_obj", is_object(F.col("_json")))
    stage = stage.withColumn("_cust", F.when(F.col("_is_obj"), member(F.col("_json"), "customer"))).drop("_json")
    stage = stage.withColumn(
        "_cust_bad", F.col("_is_obj") & is_present(F.col("_cust")) & ~is_object(F.col("_cust"))
    )
    base = (
        F.when(~F.col("_is_obj"), F.array(F.lit(NOT_OBJECT)))
        .when(F.col("_cust_bad"), F.array(F.lit(CUSTOMER_NOT_OBJECT)))
        .otherwise(F.array().cast("array<string>"))
    )
    stage = stage.withColumn(
        "_obj", F.when(F.col("_is_obj") & ~F.col("_cust_bad") & is_object(F.col("_cust")), F.col("_cust"))
    ).drop("_cust")
    return type_profile_object(stage, "_obj", base).drop("_is_obj", "_cust_bad")
