"""Delivery requests and attempts as streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bistroflow.functions.receipts import FAILED, LOGGED, SENT, delivery_status, structured_receipt
from bistroflow.functions.text import normalize_address
from bistroflow.operators.delivery import readiness, route_requests, with_sender
from bistroflow.plans.backend_delivery import Providers
from bistroflow.plans.delivery_requests import outcomes
from bistroflow.streaming.io import DAY, Batch, run_until_caught_up, unseen, write_batch
from bistroflow.streaming.ledger import deliver_once

ANSWER_SCHEMA = (
    "request_id bigint, message_key string, outcome string, backend string, success boolean, message string, "
    "error string, fix string, ready boolean"
)
OUTCOME_SCHEMA = "request_id bigint, message_key string, outcome string, success boolean, message string, ready boolean"
MESSAGE_STATE_SCHEMA = "campaign_id string, message_key string, attempted bigint, sent bigint, logged bigint, failed bigint"
QUOTA_SCHEMA = "sender_email string, window_start timestamp, window_end timestamp, sent bigint"


def dedupe_send_requests(
    requests: DataFrame, out_dir: str, checkpoint: str, run=run_until_caught_up
) -> StreamingQuery:
    """Append each request id once to ``<out_dir>/requests``, partitioned by the ``day`` of the request."""
    spark, path = requests.sparkSession, f"{out_dir}/requests"

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        write_batch(unseen(spark, rows, path, ["request_id"], "requested_at", batch), path, batch, [DAY])

    return run(requests, checkpoint, on_batch)


def _stream_requests(
    spark: SparkSession,
    requests: DataFrame,
    senders: DataFrame,
    out_dir: str,
    checkpoint: str,
    default_sender: str,
    default_backend: str,
    prepare: Callable[[DataFrame], DataFrame],
    answer: Callable[[DataFrame], DataFrame],
    providers: Providers | None,
    run: Callable[..., StreamingQuery],
) -> StreamingQuery:
    """Answer each new request once in ``<out_dir>/outcomes``, sending through the ledger in ``out_dir``.

    ``answer`` gets the routed requests with the columns of their sender, and the
    receipt of each request that had its message sent as ``receipt``, else NULL.
    """
    path = f"{out_dir}/outcomes"

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        routed = route_requests(unseen(spark, rows, path, ["request_id"], "requested_at", batch)).persist()
        try:
            sends = routed.filter(F.col("route") == "send")
            receipts = deliver_once(spark, sends, out_dir, batch, prepare, providers)
            receipts = receipts.select("request_id", F.struct(*[c for c in receipts.columns if c != "request_id"]).alias("receipt"))
            asked = readiness(with_sender(routed, senders, default_sender, default_backend))
            write_batch(answer(asked.join(receipts, "request_id", "left")), path, batch, [DAY])
        finally:
            routed.unpersist()

    return run(requests, checkpoint, on_batch)


def stream_deliveries(
    spark: SparkSession,
    requests: DataFrame,
    senders: DataFrame,
    out_dir: str,
    checkpoint: str,
    default_sender: str,
    default_backend: str = "mock",
    run=run_until_caught_up,
) -> StreamingQuery:
    """Answer each new request; log each message key once overall, sending nothing.

    Receipts are in ``<out_dir>/receipts``, one for each message key, and answers
    in ``<out_dir>/outcomes``.  See :mod:`bistroflow.streaming.ledger` for what
    happens when streams stop, resume or start anew.
    """

    def prepare(chosen: DataFrame) -> DataFrame:
        return chosen.withColumn("requested_backend", F.lit("mock")).withColumn("smtp_configured", F.lit(False))

    def answer(asked: DataFrame) -> DataFrame:
        known = asked.filter("request_id is not null")
        return outcomes(known.withColumn("delivered", F.col("receipt.status").isNotNull()), DAY)

    return _stream_requests(
        spark, requests, senders, out_dir, checkpoint, default_sender, default_backend, prepare, answer, None, run
    )


def stream_backend_deliveries(
    spark: SparkSession,
    requests: DataFrame,
    senders: DataFrame,
    out_dir: str,
    checkpoint: str,
    providers: Providers,
    default_sender: str,
    default_backend: str = "mock",
    run=run_until_caught_up,
) -> StreamingQuery:
    """Answer each new request; send each message key once overall through its sender's backend.

    ``providers`` builds the transports by backend name in each sending task.
    Answers in ``<out_dir>/outcomes`` have the wording of structured receipts.
    A message whose sending was cut off is answered as failed, and not sent again.
    """

    def prepare(chosen: DataFrame) -> DataFrame:
        return with_sender(chosen, senders, default_sender, default_backend).withColumn("requested_backend", F.col("backend"))

    def answer(asked: DataFrame) -> DataFrame:
        route, receipt = F.col("route"), F.col("receipt")
        accepted = F.when(receipt["status"] == SENT, True).when(receipt["status"] == FAILED, False)
        said = structured_receipt(
            receipt["backend"], accepted, receipt["customer_name"], receipt["sender_email"], receipt["error"], receipt["requested_backend"]
        )
        sent, status = receipt.isNotNull(), route == "status"
        outcome = (
            F.when(sent, receipt["status"])
            .when(route == "send", F.lit("duplicate"))
            .when(route == "unknown", F.lit("unknown_action"))
            .otherwise(route)
        )
        return asked.select(
            "request_id",
            "message_key",
            outcome.alias("outcome"),
            F.when(sent, receipt["backend"]).when(status, F.col("backend")).alias("backend"),
            F.when(sent, said["success"]).when(route.isin("rejected", "unknown"), False).alias("success"),
            F.when(sent, said["message"]).alias("message"),
            F.when(sent, said["error"]).when(route == "unknown", F.col("message")).alias("error"),
            F.when(sent, said["fix"]).when(status, F.col("fix")).alias("fix"),
            F.when(status, F.col("ready")).alias("ready"),
            DAY,
        )

    return _stream_requests(
        spark, requests, senders, out_dir, checkpoint, default_sender, default_backend, prepare, answer, providers, run
    )


def stream_campaign_summary(
    attempts: DataFrame, out_dir: str, checkpoint: str, run=run_until_caught_up
) -> StreamingQuery:
    """Per-message receipt counts kept current in state; campaign totals derive from them.

    The stateful aggregation is keyed by (campaign, message) so the distinct
    message count is exact; each micro-batch upserts the messages it changed
    into ``<out_dir>/messages``.
    """
    unique = attempts.dropDuplicates(["attempt_id"])
    status = delivery_status(F.col("backend"), F.col("accepted"))
    per_message = unique.groupBy("campaign_id", "message_key").agg(
        F.count("*").alias("attempted"),
        F.count_if(status == SENT).alias("sent"),
        F.count_if(status == LOGGED).alias("logged"),
        F.count_if(status == FAILED).alias("failed"),
    )

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        write_batch(rows, f"{out_dir}/messages", batch)

    return run(per_message, checkpoint, on_batch, output_mode="update")


def summarize_messages(per_message: DataFrame) -> DataFrame:
    """Campaign totals from the current per-message counts."""
    return per_message.groupBy("campaign_id").agg(
        F.sum("attempted").alias("attempted"),
        F.sum("sent").alias("sent"),
        F.sum("logged").alias("logged"),
        F.sum("failed").alias("failed"),
        F.count("*").alias("messages"),
    )


def stream_sender_quota(attempts: DataFrame, out_dir: str, checkpoint: str, run=run_until_caught_up) -> StreamingQuery:
    """Sent attempts per sender over 24-hour windows sliding by the hour.

    Each attempt falls in 24 windows (a bounded fan-out); the aggregation
    is partial per window and written in update mode to ``<out_dir>/quota``.
    """
    sent = attempts.filter(delivery_status(F.col("backend"), F.col("accepted")) == SENT).dropDuplicates(["attempt_id"])
    counts = sent.groupBy(
        normalize_address(F.col("sender_email")).alias("sender_email"),
        F.window("attempted_at", "24 hours", "1 hour").alias("w"),
    ).agg(F.count("*").alias("sent"))
    shaped = counts.select("sender_email", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sent")

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        write_batch(rows, f"{out_dir}/quota", batch)

    return run(shaped, checkpoint, on_batch, output_mode="update")


