"""Offer request events: typing, validation, pricing and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.timeutil import utc_date
from bistroflow.operators.profiles import RULE_REQUIRED, fill_profile_defaults, validate_profiles
from bistroflow.plans.rule_campaign import offer_response_body, price_and_render
from bistroflow.sources.profiles import PROFILE_COLUMNS, parse_offer_text

RESPONSE_COLUMNS = ["event_id", "status_code", "response_body", "discount"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` (replays are exact copies)."""
    return events.dropDuplicates(["event_id"])


def parse_offer_events(events: DataFrame) -> DataFrame:
    """Typed customer profile and ``parse_errors`` per event."""
    return parse_offer_text(events)


def answer_offers(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(responses, rejected) for typed offer events; keeps all event columns."""
    validated = validate_profiles(parsed, RULE_REQUIRED)
    accepted = validated.filter(F.col("accepted"))
    rejected = validated.filter(~F.col("accepted"))
    rendered = price_and_render(fill_profile_defaults(accepted))
    responses = rendered.withColumn("status_code", F.lit(200)).withColumn("response_body", offer_response_body())
    return responses, rejected


def offer_responses(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``event_id, status_code, response_body, discount``, rejected events)."""
    responses, rejected = answer_offers(parse_offer_events(distinct_events(events)))
    return responses.select(*RESPONSE_COLUMNS), rejected.select("event_id", "reasons", "input_text")


def late_offer_events(events: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Events received more than ``threshold_seconds`` after they happened."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        distinct_events(events.select("event_id", "event_time", "received_at"))
        .withColumn("_delay", delay_micros)
        .filter(F.col("_delay") > F.lit(threshold_seconds * 1_000_000))
        .select(
            "event_id",
            utc_date(F.col("event_time")).alias("event_day"),
            F.floor(F.col("_delay") / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def profile_output() -> list[str]:
    return ["event_id", *PROFILE_COLUMNS, "parse_errors"]
