"""Batch handling of delivery requests.

Each distinct request is routed: complete sends are delivered once per
message key (the earliest request wins; later ones are duplicates), status
requests get the sender's readiness, unknown actions an error message, and
incomplete sends are rejected and kept with the names of the missing fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.operators.delivery import (
    RECEIPT_SCHEMA,
    deliver_messages,
    readiness,
    route_requests,
    with_sender,
)
from bistroflow.sources.tables import read_or_empty

RESULT_COLUMNS = ["request_id", "message_key", "outcome", "success", "message", "ready"]


def first_request_per_key(sends: DataFrame) -> DataFrame:
    """``request_id`` of the earliest complete send of each message key."""
    return sends.groupBy("message_key").agg(
        F.min_by("request_id", F.struct("requested_at", "request_id")).alias("request_id")
    )


def outcomes(asked: DataFrame, *carried: str) -> DataFrame:
    """Final outcome of each routed request, with the columns ``carried``.

    ``delivered`` says whether the request had its message delivered, where NULL
    means no, and ``ready`` whether its sender is ready.
    """
    route = F.col("route")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    outcome = (
        F.when(route == "send", F.when(delivered, F.lit("logged")).otherwise(F.lit("duplicate")))
        .when(route == "rejected", F.lit("rejected"))
        .when(route == "status", F.lit("status"))
        .otherwise(F.lit("unknown_action"))
    )
    success = (
        F.when((route == "send") & delivered, F.lit(True))
        .when(route.isin("rejected", "unknown"), F.lit(False))
    )
    message = (
        F.when((route == "send") & delivered, F.concat(F.lit("Email logged for "), F.col("customer_name"), F.lit(" (not sent)")))
        .when(route == "unknown", F.col("message"))
    )
    return asked.select(
        "request_id",
        "message_key",
        outcome.alias("outcome"),
        success.cast("boolean").alias("success"),
        message.cast("string").alias("message"),
        F.when(route == "status", F.col("ready")).alias("ready"),
        *carried,
    )


def handle_delivery_requests(
    spark: SparkSession,
    requests: DataFrame,
    senders: DataFrame,
    run_dir: str,
    receipts_path: str,
    default_sender: str,
    default_backend: str = "mock",
) -> DataFrame:
    """Route and deliver a batch; writes rejects, receipts and the outcome table."""
    routed = route_requests(requests)
    routed.filter(F.col("route") == "rejected").select(
        "request_id", "message_key", "campaign_id", "requested_at", "missing", *[c for c in ("to_email", "customer_name", "subject", "body")]
    ).write.parquet(f"{run_dir}/rejected_requests")

    sends = routed.filter(F.col("route") == "send")
    stored = read_or_empty(spark, receipts_path, RECEIPT_SCHEMA).select("message_key")
    firsts = first_request_per_key(sends.join(stored, "message_key", "left_anti"))
    to_send = sends.join(firsts.select("request_id"), "request_id")
    deliver_messages(spark, to_send.select("campaign_id", "message_key", "customer_name", "to_email", "subject", "body"), receipts_path)

    status_rows = routed.filter(F.col("route") == "status")
    ready = readiness(with_sender(status_rows, senders, default_sender, default_backend)).select("request_id", "ready")
    delivered = firsts.select("request_id", F.lit(True).alias("delivered"))
    result = outcomes(routed.join(delivered, "request_id", "left").join(ready, "request_id", "left"))
    result.write.parquet(f"{run_dir}/outcomes")
    return spark.read.parquet(f"{run_dir}/outcomes")
