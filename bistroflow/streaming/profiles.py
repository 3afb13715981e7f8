"""Landed profile lines as a stream: typed ingestion and rule offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bistroflow.operators.profiles import RULE_REQUIRED, fill_profile_defaults, validate_profiles
from bistroflow.plans.rule_campaign import RULE_OUTPUT, price_and_render
from bistroflow.sources.profiles import PROFILE_COLUMNS, parse_profile_lines
from bistroflow.streaming.io import DAY, Batch, run_until_caught_up, unseen, write_batch

KEY = ["object_key", "line_no"]
TYPED_SCHEMA = (
    "object_key string, line_no int, customer_id bigint, name string, email string, favorite_dish string, "
    "days_since_visit int, visit_count int, segment string, parse_errors array<string>, payload string"
)
RULE_SCHEMA = (
    "object_key string, line_no int, customer_id bigint, to_email string, customer_name string, segment string, "
    "discount int, subject string, body string, reasons array<string>, payload string"
)


def _outcome(ok) -> F.Column:
    return F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected"))


def ingest_profile_files(lines: DataFrame, out_dir: str, checkpoint: str, run=run_until_caught_up) -> StreamingQuery:
    """Type each newly landed line once; failed lines also form the quarantine.

    Writes ``<out_dir>/profiles`` partitioned by landing ``day`` and ``outcome``:
    the whole table is the typed profiles, ``outcome=rejected`` the
    quarantine with the raw payload.
    """
    spark, path = lines.sparkSession, f"{out_dir}/profiles"

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        typed = parse_profile_lines(unseen(spark, rows, path, KEY, "landed_at", batch)).withColumn("outcome", _outcome(F.size("parse_errors") == 0))
        write_batch(typed.select(*KEY, *PROFILE_COLUMNS, "parse_errors", "payload", "outcome", DAY), path, batch, [DAY, "outcome"])

    return run(lines, checkpoint, on_batch)


def stream_rule_campaign(lines: DataFrame, out_dir: str, checkpoint: str, run=run_until_caught_up) -> StreamingQuery:
    """Price and render each newly landed valid line; invalid lines go to the rejects.

    Writes ``<out_dir>/messages`` partitioned by landing ``day`` and ``outcome``.
    """
    spark, path = lines.sparkSession, f"{out_dir}/messages"

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        new = unseen(spark, rows, path, KEY, "landed_at", batch)
        validated = validate_profiles(parse_profile_lines(new), RULE_REQUIRED)
        raw = validated.withColumn("to_email", F.col("email")).withColumn("customer_name", F.col("name"))
        rendered = price_and_render(fill_profile_defaults(raw)).withColumn("outcome", _outcome(F.col("accepted")))
        write_batch(rendered.select(*RULE_OUTPUT, "reasons", "payload", "outcome", DAY), path, batch, [DAY, "outcome"])

    return run(lines, checkpoint, on_batch)
