"""Rule-priced offers: from typed profiles to rendered subject and body.

The flow is validate -> fill defaults -> look up the segment discount ->
lapse uplift -> first name -> segment template.  It is a chain of
projections without a shuffle or Python evaluation, so it streams as well
as it runs in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.operators.pricing import apply_lapse_uplift, lookup_discount
from bistroflow.operators.profiles import (
    RULE_REQUIRED,
    fill_profile_defaults,
    split_validated,
    validate_profiles,
)
from bistroflow.operators.rendering import extract_first_name, render_segment_messages

RULE_OUTPUT = [
    "object_key",
    "line_no",
    "customer_id",
    "to_email",
    "customer_name",
    "segment",
    "discount",
    "subject",
    "body",
]


def price_and_render(defaulted: DataFrame) -> DataFrame:
    """Discount, first name and rendered message for defaulted profiles."""
    priced = apply_lapse_uplift(lookup_discount(defaulted))
    return render_segment_messages(extract_first_name(priced))


def rule_offers(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(offers, rejected) for typed profile lines.

    ``offers`` keeps the raw ``email`` and ``name`` as ``to_email`` and
    ``customer_name`` next to the defaulted profile, the discount and the
    rendered texts; ``rejected`` carries the ``reasons``.
    """
    accepted, rejected = split_validated(validate_profiles(parsed, RULE_REQUIRED))
    raw = accepted.withColumn("to_email", F.col("email")).withColumn("customer_name", F.col("name"))
    return price_and_render(fill_profile_defaults(raw)), rejected


def rule_campaign_rows(offers: DataFrame) -> DataFrame:
    return offers.select(*RULE_OUTPUT)


def offer_response_body(subject: str = "subject", body: str = "body", discount: str = "discount"):
    """JSON text ``{"subject":..., "body":..., "discount":"<digits>"}``."""
    return F.to_json(
        F.struct(
            F.col(subject).alias("subject"),
            F.col(body).alias("body"),
            F.col(discount).cast("string").alias("discount"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_offer_responses(offers: DataFrame, keys: list[str]) -> DataFrame:
    """The handler's response per offer: status 200 and the JSON body."""
    return offers.select(
        *keys,
        F.lit(200).alias("status_code"),
        offer_response_body().alias("response_body"),
    )


