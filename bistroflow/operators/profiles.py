"""Validation, defaults and per-customer choice of landed profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.text import is_blank
from bistroflow.sources.profiles import NOT_OBJECT, PROFILE_COLUMNS

# Fields the model path needs; the rule path requires none.
MODEL_REQUIRED = ("customer_id", "name", "email", "favorite_dish", "days_since_visit")
RULE_REQUIRED: tuple[str, ...] = ()

# Defaults for absent profile fields (NULL means absent).
PROFILE_DEFAULTS = {
    "segment": "new_customer",
    "days_since_visit": 0,
    "name": "Valued Customer",
    "favorite_dish": "your favorite dish",
    "visit_count": 0,
}


def validate_profiles(parsed: DataFrame, required: Sequence[str] = RULE_REQUIRED) -> DataFrame:
    """Add ``reasons`` (sorted) and ``accepted`` to typed profile lines.

    Reasons are the parse errors, ``blank_name`` for an empty or white-space
    name, and ``missing:<field>`` for each required field that is NULL, unless
    the line is not an object or that field already failed to parse.
    """
    errors = F.col("parse_errors")
    extra = [F.when(is_blank(F.col("name")), F.lit("blank_name"))]
    for field in required:
        if field not in PROFILE_COLUMNS:
            raise ValueError(f"unknown profile field: {field}")
        extra.append(
            F.when(
                F.col(field).isNull()
                & ~F.array_contains(errors, NOT_OBJECT)
                & ~F.array_contains(errors, f"bad_type:{field}"),
                F.lit(f"missing:{field}"),
            )
        )
    reasons = F.array_sort(F.concat(errors, F.array_compact(F.array(*extra))))
    return parsed.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of :func:`validate_profiles` output."""
    return validated.filter(F.col("accepted")), validated.filter(~F.col("accepted"))


def fill_profile_defaults(profiles: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace NULL profile fields by their defaults; present values stay as they are."""
    defaults = PROFILE_DEFAULTS if defaults is None else defaults
    cols = []
    for c in profiles.columns:
        if c in defaults:
            cols.append(F.coalesce(F.col(c), F.lit(defaults[c])).alias(c))
        else:
            cols.append(F.col(c))
    return profiles.select(*cols)


def latest_line_per_customer(lines: DataFrame) -> DataFrame:
    """One line per non-NULL ``customer_id``: latest ``landed_at``, then greatest
    ``object_key``, then greatest ``line_no``.

    A ``max_by`` aggregate keeps the choice a partial (map-side) aggregation,
    so a customer with very many lines never lands whole in one task.
    """
    order = F.struct("landed_at", "object_key", "line_no")
    others = [c for c in lines.columns if c != "customer_id"]
    chosen = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(F.struct(*others), order).alias("_row"))
    )
    return chosen.select("customer_id", "_row.*")


def conflicting_profiles(validated: DataFrame) -> DataFrame:
    """Customers whose accepted lines disagree on any typed field.

    Columns: ``customer_id, lines, variants, segments``.
    """
    accepted = validated.filter(F.col("accepted") & F.col("customer_id").isNotNull())
    variant = F.to_json(
        F.struct(*[F.col(c) for c in PROFILE_COLUMNS if c != "customer_id"]),
        {"ignoreNullFields": "false"},
    )
    return (
        accepted.groupBy("customer_id")
        .agg(
            F.count_distinct("object_key", "line_no").alias("lines"),
            F.count_distinct(variant).alias("variants"),
            F.array_sort(F.collect_set("segment")).alias("segments"),
        )
        .filter(F.col("variants") > 1)
    )


def reject_reasons_summary(parsed: DataFrame) -> DataFrame:
    """Rejected lines per reason for the rule and the model path.

    Columns: ``path, reason, lines, rejected_lines``.
    """
    parts = []
    for path, required in (("rule", RULE_REQUIRED), ("model", MODEL_REQUIRED)):
        rejected = validate_profiles(parsed, required).filter(~F.col("accepted"))
        parts.append(rejected.select(F.lit(path).alias("path"), "object_key", "line_no", "reasons"))
    both = parts[0].unionByName(parts[1])
    per_reason = (
        both.select("path", "object_key", "line_no", F.explode("reasons").alias("reason"))
        .groupBy("path", "reason")
        .agg(F.count_distinct("object_key", "line_no").alias("lines"))
    )
    per_path = both.groupBy("path").agg(F.count_distinct("object_key", "line_no").alias("rejected_lines"))
    return per_reason.join(per_path, "path").select("path", "reason", "lines", "rejected_lines")
