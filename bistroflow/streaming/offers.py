"""Offer request events as a stream: responses and hourly volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bistroflow.operators.profiles import RULE_REQUIRED, fill_profile_defaults, validate_profiles
from bistroflow.plans.rule_campaign import offer_response_body, price_and_render
from bistroflow.sources.profiles import parse_offer_text
from bistroflow.streaming.io import DAY, Batch, latest_per_key, run_until_caught_up, unseen, write_batch

RESPONSE_SCHEMA = "event_id bigint, status_code int, response_body string, discount int, reasons array<string>, input_text string"
VOLUME_SCHEMA = "window_start timestamp, window_end timestamp, discount int, offers bigint"


def _answered(events: DataFrame) -> DataFrame:
    validated = validate_profiles(parse_offer_text(events), RULE_REQUIRED)
    return price_and_render(fill_profile_defaults(validated))


def stream_offers(events: DataFrame, out_dir: str, checkpoint: str, run=run_until_caught_up) -> StreamingQuery:
    """One response per event id; invalid events go to the reject side.

    Writes ``<out_dir>/responses`` partitioned by the UTC ``day`` of the event and
    by ``outcome``.  An event that already has a response there is skipped, so
    the stream keeps no state of its own.
    """
    spark, path = events.sparkSession, f"{out_dir}/responses"

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        new = unseen(spark, rows, path, ["event_id"], "event_time", batch)
        answered = _answered(new).select(
            "event_id",
            F.lit(200).alias("status_code"),
            offer_response_body().alias("response_body"),
            "discount",
            "reasons",
            "input_text",
            F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
            DAY,
        )
        write_batch(answered, path, batch, [DAY, "outcome"])

    return run(events, checkpoint, on_batch)


def offer_volume_by_hour(events: DataFrame, out_dir: str, checkpoint: str, run=run_until_caught_up) -> StreamingQuery:
    """Distinct answered events per event-time hour and discount, kept current.

    A streaming aggregation in update mode; each micro-batch writes the
    windows it changed to ``<out_dir>/volume`` and the latest row per window
    and discount is the current count.  No watermark: late events still
    update their hour.
    """
    answered = _answered(events.dropDuplicates(["event_id"]))
    # Count valid events inside the aggregate rather than filtering first:
    # the filter would be pushed into the JSON typing and parse it twice.
    counts = answered.groupBy(F.window("event_time", "1 hour").alias("w"), "discount").agg(
        F.count_if(F.col("accepted")).alias("offers")
    )
    shaped = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "discount", "offers"
    )

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        write_batch(rows, f"{out_dir}/volume", batch)

    return run(shaped, checkpoint, on_batch, output_mode="update")


def current_hourly_volume(log: DataFrame) -> DataFrame:
    """The hourly volume table: latest count per window and discount, non-zero only."""
    return (
        latest_per_key(log, ["window_start", "discount"])
        .filter(F.col("offers") > 0)
        .select("window_start", "window_end", "discount", "offers")
    )
