"""Delivery: backends, readiness, request routing and message delivery."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.session import ship_code_with_tasks

from bistroflow.functions.receipts import (
    SES_STATUS_FIX,
    SMTP_STATUS_FIX,
    delivery_status,
    structured_receipt,
    text_receipt,
)
from bistroflow.functions.text import normalize_address, render_template
from bistroflow.sources.tables import read_or_empty

KNOWN_BACKENDS = ("mock", "ses", "agentcore")
SEND_ACTION = "send_email"
STATUS_ACTION = "get_status"
MESSAGE_FIELDS = ("to_email", "customer_name", "subject", "body")

RECEIPT_SCHEMA = (
    "campaign_id string, message_key string, customer_name string, backend string, status string, "
    "message_id string, error string, attempted_at timestamp"
)
RECEIPT_COLUMNS = ["campaign_id", "message_key", "customer_name", "backend", "status", "message_id", "error"]
STORED_RECEIPT_COLUMNS = [*RECEIPT_COLUMNS, "attempted_at"]


# --- recorded attempts -------------------------------------------------------


def with_status(attempts: DataFrame) -> DataFrame:
    """Add ``status`` (sent, logged or failed) to recorded attempts."""
    return attempts.withColumn("status", delivery_status(F.col("backend"), F.col("accepted")))


def format_text_receipts(attempts: DataFrame) -> DataFrame:
    """``attempt_id, status, text_receipt`` per recorded attempt."""
    c = F.col
    return attempts.select(
        "attempt_id",
        delivery_status(c("backend"), c("accepted")).alias("status"),
        text_receipt(c("backend"), c("accepted"), c("customer_name"), c("provider_message_id"), c("error"), c("requested_backend")).alias(
            "text_receipt"
        ),
    )


def format_structured_receipts(attempts: DataFrame) -> DataFrame:
    """``attempt_id, success, backend, message, error, fix`` per recorded attempt."""
    c = F.col
    r = structured_receipt(c("backend"), c("accepted"), c("customer_name"), c("sender_email"), c("error"), c("requested_backend"))
    return attempts.select(
        "attempt_id", r["success"].alias("success"), "backend", r["message"].alias("message"),
        r["error"].alias("error"), r["fix"].alias("fix"),
    )


# --- senders and requests ------------------------------------------------------


def _senders(senders: DataFrame) -> DataFrame:
    return senders.select(
        normalize_address(F.col("sender_email")).alias("_sender"),
        F.col("backend").alias("_backend"),
        "sender_verified",
        "smtp_configured",
        "max_24_hour",
        "max_send_rate",
    )


def with_sender(requests: DataFrame, senders: DataFrame, default_sender: str, default_backend: str = "mock") -> DataFrame:
    """Add the normalised ``sender_email``, its ``backend`` and sender flags.

    A NULL sender takes ``default_sender``; a sender missing from
    ``senders`` takes ``default_backend``.  The join key is the normalised
    address, which is unique in the (small, size-checked) senders table.
    """
    sender = normalize_address(F.coalesce(F.col("sender_email"), F.lit(default_sender)))
    joined = requests.withColumn("sender_email", sender).join(
        _senders(senders), F.col("sender_email") == F.col("_sender"), "left"
    )
    return joined.withColumn("_matched", F.col("_sender").isNotNull()).withColumn(
        "backend", F.coalesce(F.col("_backend"), F.lit(default_backend))
    ).drop("_sender", "_backend")


def effective_backend(backend: Column, smtp_configured: Column) -> Column:
    """Backend that actually handles a send: SMTP without a password logs instead."""
    return (
        F.when(backend.isin(*KNOWN_BACKENDS), backend)
        .when(backend == "smtp", F.when(F.coalesce(smtp_configured, F.lit(False)), F.lit("smtp")).otherwise(F.lit("mock")))
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` (replays are exact copies)."""
    return requests.dropDuplicates(["request_id"])


def action_of(action: Column) -> Column:
    return F.coalesce(action, F.lit(SEND_ACTION))


def send_requests_only(requests: DataFrame) -> DataFrame:
    return requests.filter(action_of(F.col("action")) == SEND_ACTION)


def resolve_backend(requests: DataFrame, senders: DataFrame, default_sender: str, default_backend: str = "mock") -> DataFrame:
    """``request_id, sender_email, requested_backend, effective_backend`` per send request."""
    resolved = with_sender(send_requests_only(distinct_requests(requests)), senders, default_sender, default_backend)
    return resolved.select(
        "request_id",
        "sender_email",
        F.col("backend").alias("requested_backend"),
        effective_backend(F.col("backend"), F.col("smtp_configured")).alias("effective_backend"),
    )


def readiness(df: DataFrame) -> DataFrame:
    """Add ``ready`` and ``fix`` from ``backend`` and the sender flags."""
    backend = F.col("backend")
    verified = F.col("sender_verified")
    configured = F.coalesce(F.col("smtp_configured"), F.lit(False))
    ready = (
        F.when(backend == "ses", F.coalesce(verified, F.lit(False)))
        .when(backend == "smtp", configured)
        .otherwise(F.lit(True))
    )
    fix = (
        F.when((backend == "ses") & (verified == F.lit(False)), render_template(SES_STATUS_FIX, {"sender": F.col("sender_email")}))
        .when((backend == "smtp") & ~configured, F.lit(SMTP_STATUS_FIX))
    )
    return df.withColumn("ready", ready).withColumn("fix", fix)


def sender_readiness(requests: DataFrame, senders: DataFrame, default_sender: str, default_backend: str = "mock") -> DataFrame:
    """``request_id, sender_email, backend, ready, fix`` per distinct request."""
    resolved = with_sender(distinct_requests(requests), senders, default_sender, default_backend)
    return readiness(resolved).select("request_id", "sender_email", "backend", "ready", "fix")


def route_requests(requests: DataFrame) -> DataFrame:
    """``request_id, route, missing, message``: send, rejected, status or unknown."""
    action = action_of(F.col("action"))
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in sorted(MESSAGE_FIELDS)]))
    is_send = action == SEND_ACTION
    route = (
        F.when(is_send & (F.size(missing) == 0), F.lit("send"))
        .when(is_send, F.lit("rejected"))
        .when(action == STATUS_ACTION, F.lit("status"))
        .otherwise(F.lit("unknown"))
    )
    return (
        distinct_requests(requests)
        .withColumn("route", route)
        .withColumn("missing", F.when(F.col("route") == "rejected", missing).otherwise(F.array().cast("array<string>")))
        .withColumn("message", F.when(F.col("route") == "unknown", F.concat(F.lit("Unknown action: "), F.col("action"))))
    )


# --- delivering messages -------------------------------------------------------------


class Transport(Protocol):
    """Sends one message and returns the provider's message id; raises when refused.

    A message that wasn't refused counts as sent, with or without an id: SMTP gives none.
    """

    name: str

    def send(self, message: dict) -> str | None: ...


def _send_partitions(transport_factory: Callable[[], Transport]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            out = []
            for message in batch.to_dict("records"):
                message_id, error, status = None, None, "sent"
                try:
                    message_id = transport.send(message)
                except Exception as exc:
                    error, status = str(exc), "failed"
                out.append(
                    {
                        "campaign_id": message["campaign_id"],
                        "message_key": message["message_key"],
                        "customer_name": message["customer_name"],
                        "backend": getattr(transport, "name", None),
                        "status": status,
                        "message_id": message_id,
                        "error": error,
                        "attempted_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                    }
                )
            yield pd.DataFrame(out, columns=STORED_RECEIPT_COLUMNS)

    return send_all


def deliver_messages(
    spark: SparkSession,
    messages: DataFrame,
    receipts_path: str,
    transport_factory: Callable[[], Transport] | None = None,
    concurrency: int = 8,
    retry_failed: bool = False,
) -> DataFrame:
    """Deliver messages that have no stored receipt and append their receipts.

    Messages whose ``message_key`` already has a receipt are skipped (an
    anti join against the receipts table), and a key given several times is
    sent once.  With ``retry_failed``, messages with nothing but failed
    receipts are sent again.  Without a transport nothing
    leaves the cluster: receipts are ``mock``/``logged``, computed in the
    JVM.  With one, each partition builds one transport and sends its rows;
    the messages are spread over ``concurrency`` of them.  The receipts
    are written in a single action and read back, so no recomputation can
    send a message twice (task retries can still repeat a send: delivery is
    at least once unless the provider de-duplicates on ``message_key``).
    """
    stored = read_or_empty(spark, receipts_path, RECEIPT_SCHEMA)
    if retry_failed:
        stored = stored.filter(F.col("status") != "failed")
    pending = messages.dropDuplicates(["message_key"]).join(stored.select("message_key"), "message_key", "left_anti")
    if transport_factory is None:
        receipts = pending.select(
            "campaign_id",
            "message_key",
            "customer_name",
            F.lit("mock").alias("backend"),
            F.lit("logged").alias("status"),
            F.lit(None).cast("string").alias("message_id"),
            F.lit(None).cast("string").alias("error"),
            F.current_timestamp().alias("attempted_at"),
        )
    else:
        ship_code_with_tasks()
        fields = pending.select("campaign_id", "message_key", "customer_name", "to_email", "subject", "body")
        receipts = fields.repartition(concurrency).mapInPandas(_send_partitions(transport_factory), RECEIPT_SCHEMA)
    receipts.write.mode("append").parquet(receipts_path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)
