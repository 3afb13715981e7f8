"""Keyed messages and the campaign outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.functions.keys import message_key
from bistroflow.operators.profiles import latest_line_per_customer

MESSAGE_COLUMNS = [
    "campaign_id",
    "message_key",
    "customer_id",
    "to_email",
    "customer_name",
    "subject",
    "body",
    "discount",
    "origin",
]
OUTBOX_SCHEMA = (
    "message_key string, customer_id bigint, to_email string, customer_name string, subject string, "
    "body string, discount int, origin string, preview string, campaign_id string"
)


def project_messages(offers: DataFrame, campaign_id: str, origin: str = "rule") -> DataFrame:
    """One keyed message per customer of a campaign from rendered rule offers.

    ``offers`` are rendered, accepted lines carrying ``landed_at``,
    ``object_key``, ``line_no``, ``customer_id``, raw ``email``, defaulted
    ``name``, ``subject``, ``body`` and ``discount``.  Lines without a
    customer id are dropped; each customer keeps its latest line.
    """
    chosen = latest_line_per_customer(
        offers.select("customer_id", "landed_at", "object_key", "line_no", "email", "name", "subject", "body", "discount")
    )
    cid = F.lit(campaign_id)
    return chosen.select(
        cid.alias("campaign_id"),
        message_key(cid, F.col("customer_id")).alias("message_key"),
        "customer_id",
        F.col("email").alias("to_email"),
        F.col("name").alias("customer_name"),
        "subject",
        "body",
        F.col("discount").cast("int").alias("discount"),
        F.lit(origin).alias("origin"),
    )


def with_preview(messages: DataFrame) -> DataFrame:
    """Add the printable ``preview`` block of each message."""
    preview = F.concat(
        F.lit("--- EMAIL TO: "),
        F.coalesce(F.col("customer_name"), F.lit("")),
        F.lit(" ("),
        F.coalesce(F.col("to_email"), F.lit("")),
        F.lit(") ---\nSUBJECT: "),
        F.coalesce(F.col("subject"), F.lit("")),
        F.lit("\nBODY:\n"),
        F.coalesce(F.col("body"), F.lit("")),
        F.lit("\n--- END EMAIL ---"),
    )
    return messages.withColumn("preview", preview)


def write_outbox(messages: DataFrame, outbox_path: str) -> None:
    """Write messages to the outbox, partitioned by campaign.

    Only the campaigns present in ``messages`` are replaced (dynamic
    partition overwrite), so other campaigns in the outbox stay untouched and
    writing the same campaign twice gives the same outbox.
    """
    (
        with_preview(messages.select(*MESSAGE_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("campaign_id")
        .parquet(outbox_path)
    )


def read_outbox(spark: SparkSession, outbox_path: str, campaign_id: str | None = None) -> DataFrame:
    """The outbox as written; a campaign filter prunes to its partition."""
    df = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)
    if campaign_id is not None:
        df = df.filter(F.col("campaign_id") == campaign_id)
    return df.select(*MESSAGE_COLUMNS, "preview")
