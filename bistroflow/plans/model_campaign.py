"""Model-written campaign: profiles + recorded replies -> messages -> outbox ->
receipts -> counts.

Steps: validate profile lines for the model path (quarantine the rest),
keep each customer's latest line, join the reply that counts for the
campaign, build the message (verbatim, default-filled or fallback), write
the outbox, deliver once per message key and summarise the receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.functions.keys import message_key
from bistroflow.functions.text import first_word
from bistroflow.operators.completions import EMPTY, OBJECT, latest_replies
from bistroflow.operators.delivery import RECEIPT_SCHEMA, deliver_messages
from bistroflow.operators.messages import MESSAGE_COLUMNS, read_outbox, write_outbox
from bistroflow.operators.pricing import apply_lapse_uplift, lookup_discount
from bistroflow.operators.profiles import (
    MODEL_REQUIRED,
    fill_profile_defaults,
    latest_line_per_customer,
    validate_profiles,
)
from bistroflow.operators.rendering import FALLBACK_DISCOUNT, render_fallback, render_model_default

MODEL_OUTPUT = [
    "customer_id",
    "message_key",
    "to_email",
    "customer_name",
    "subject",
    "body",
    "discount",
    "origin",
]


def model_customers(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(chosen line per accepted customer, rejected lines) for the model path."""
    validated = validate_profiles(parsed, MODEL_REQUIRED)
    accepted = validated.filter(F.col("accepted")).drop("accepted", "reasons", "parse_errors")
    rejected = validated.filter(~F.col("accepted"))
    return latest_line_per_customer(accepted), rejected


def draft_messages(chosen: DataFrame, completions: DataFrame, campaign_id: str) -> DataFrame:
    """One message per chosen customer from the reply that counts."""
    replies = latest_replies(completions.filter(F.col("campaign_id") == campaign_id)).select(
        F.col("contact_id").alias("customer_id"),
        "kind",
        F.col("subject").alias("_subject"),
        F.col("body").alias("_body"),
        "discount_text",
        F.col("discount").alias("_discount"),
    )
    joined = chosen.join(replies, "customer_id", "left")
    first = first_word(F.col("name"))
    usable = F.col("kind").isin(OBJECT, EMPTY)
    verbatim = usable & F.col("_subject").isNotNull() & F.col("_body").isNotNull()
    d_text = F.coalesce(F.col("discount_text"), F.lit(str(FALLBACK_DISCOUNT)))
    default_subject, default_body = render_model_default(first, d_text, F.col("favorite_dish"))
    fb_subject, fb_body = render_fallback(first, F.col("days_since_visit"), F.col("favorite_dish"))
    cid = F.lit(campaign_id)
    return joined.select(
        cid.alias("campaign_id"),
        message_key(cid, F.col("customer_id")).alias("message_key"),
        "customer_id",
        F.col("email").alias("to_email"),
        F.col("name").alias("customer_name"),
        F.when(usable, F.coalesce(F.col("_subject"), default_subject)).otherwise(fb_subject).alias("subject"),
        F.when(usable, F.coalesce(F.col("_body"), default_body)).otherwise(fb_body).alias("body"),
        F.when(
            usable,
            F.when(F.col("discount_text").isNull(), F.lit(FALLBACK_DISCOUNT)).otherwise(F.col("_discount")),
        )
        .otherwise(F.lit(FALLBACK_DISCOUNT))
        .cast("int")
        .alias("discount"),
        F.when(verbatim, F.lit("model"))
        .when(usable, F.lit("model_default"))
        .otherwise(F.lit("fallback"))
        .alias("origin"),
    )


def run_model_campaign(
    spark: SparkSession,
    parsed: DataFrame,
    completions: DataFrame,
    campaign_id: str,
    run_dir: str,
    transport_factory=None,
) -> dict[str, DataFrame]:
    """Execute the campaign, writing its tables under ``run_dir``.

    Writes the rejected profile lines with reasons, the outbox (replacing
    only this campaign's partition), the receipts (appended once per message
    key; keys already receipted are not sent again) and the receipt counts.
    Running it again with the same ``run_dir`` sends nothing twice.
    Returns the outbox joined with its receipts (``messages``), the reject
    table, the counts (``summary``) and all receipts.
    """
    chosen, rejected = model_customers(parsed)
    rejected.select("object_key", "line_no", "reasons", "payload").write.mode("overwrite").parquet(
        f"{run_dir}/rejected_profiles"
    )
    outbox = f"{run_dir}/outbox"
    write_outbox(draft_messages(chosen, completions, campaign_id).select(*MESSAGE_COLUMNS), outbox)
    messages = read_outbox(spark, outbox, campaign_id)
    receipts = deliver_messages(spark, messages, f"{run_dir}/receipts", transport_factory)
    mine = receipts.join(messages.select("message_key"), "message_key", "left_semi")
    summary = mine.groupBy("campaign_id").agg(
        F.count("*").alias("attempted"),
        F.count_if(F.col("status") == "sent").alias("sent"),
        F.count_if(F.col("status") == "logged").alias("logged"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    summary.write.mode("overwrite").parquet(f"{run_dir}/summary")
    result = messages.join(receipts.select("message_key", "status"), "message_key", "left").select(
        *MODEL_OUTPUT, "status"
    )
    return {
        "messages": result,
        "rejected": spark.read.parquet(f"{run_dir}/rejected_profiles"),
        "summary": spark.read.parquet(f"{run_dir}/summary"),
        "receipts": spark.read.schema(RECEIPT_SCHEMA).parquet(f"{run_dir}/receipts"),
    }


def model_vs_rule_discount(chosen: DataFrame, completions: DataFrame, campaign_id: str) -> DataFrame:
    """Pairs of (rule discount, model discount) over customers with a model discount."""
    drafted = draft_messages(chosen, completions, campaign_id).filter(
        F.col("origin").isin("model", "model_default") & F.col("discount").isNotNull()
    ).select("customer_id", F.col("discount").alias("model_discount"))
    priced = apply_lapse_uplift(lookup_discount(fill_profile_defaults(chosen))).select(
        "customer_id", F.col("discount").alias("rule_discount")
    )
    return (
        drafted.join(priced, "customer_id")
        .groupBy("rule_discount", "model_discount")
        .agg(F.count("*").alias("customers"))
        .withColumn("model_higher", F.col("model_discount") > F.col("rule_discount"))
    )
