"""Delivery of each message through its own sender's backend.

Providers are supplied by the caller, by backend name.  An agent that raises
falls back to logging, SMTP without a password logs, and a name that isn't
known fails; no failure stops other messages.  Receipts are appended in one
write and read back, so recomputation never sends anything again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.functions.receipts import FAILED, LOGGED, SENT, text_receipt
from bistroflow.operators.delivery import Transport, route_requests, with_sender
from bistroflow.operators.reports import retry_candidates
from bistroflow.plans.delivery_requests import first_request_per_key
from bistroflow.session import ship_code_with_tasks
from bistroflow.sources.tables import read_or_empty

Providers = Callable[[], Mapping[str, Transport]]

RECEIPTS = (
    "run_id string, message_key string, campaign_id string, request_id bigint, customer_name string, "
    "requested_backend string, backend string, status string, message_id string, error string, attempted_at timestamp"
)
CONTENT = ["message_key", "campaign_id", "request_id", "customer_name", "to_email", "subject", "body"]


def requested_messages(requests: DataFrame, senders: DataFrame, default_sender: str, default_backend: str) -> DataFrame:
    """The earliest complete send request of each message key, with its sender's backend."""
    sends = route_requests(requests).filter(F.col("route") == "send")
    chosen = sends.join(first_request_per_key(sends).select("request_id"), "request_id", "left_semi")
    configured = F.coalesce("smtp_configured", F.lit(False)).alias("smtp_configured")
    return with_sender(chosen, senders, default_sender, default_backend).select(
        *CONTENT, F.col("backend").alias("requested_backend"), configured
    ).dropDuplicates(["message_key"])


def attempt(message: dict, providers: Mapping[str, Transport]) -> tuple[str | None, str, str | None, str | None]:
    """Backend, status, provider's id and error of one message."""
    backend = message["requested_backend"]
    if backend == "mock" or backend == "smtp" and not message["smtp_configured"]:
        return backend, LOGGED, None, None
    if backend not in providers:
        return None, FAILED, None, f"Unknown email backend: {backend}"
    try:
        return backend, SENT, providers[backend].send(message), None
    except Exception as error:
        return ("mock", LOGGED, None, str(error)) if backend == "agentcore" else (backend, FAILED, None, str(error))


def _send(messages: DataFrame, providers: Providers, receipts_path: str, concurrency: int) -> str:
    """Send all ``messages``, append their receipts and return this run's id."""
    run_id = uuid.uuid4().hex
    kept = ["message_key", "campaign_id", "request_id", "customer_name", "requested_backend"]

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = providers()
        for batch in batches:
            rows = [
                (run_id, *(message[c] for c in kept), *attempt(message, ready), dt.datetime.now(dt.timezone.utc))
                for message in batch.to_dict("records")
            ]
            names = ["run_id", *kept, "backend", "status", "message_id", "error", "attempted_at"]
            yield pd.DataFrame(rows, columns=names).astype({"attempted_at": "datetime64[us, UTC]"})

    ship_code_with_tasks()
    messages.repartition(concurrency).mapInPandas(send_all, RECEIPTS).write.mode("append").parquet(receipts_path)
    return run_id


def deliver_by_backend(
    spark: SparkSession,
    requests: DataFrame,
    senders: DataFrame,
    receipts_path: str,
    providers: Providers,
    default_sender: str,
    default_backend: str = "mock",
    concurrency: int = 8,
) -> DataFrame:
    """Send every requested message that has no receipt yet; all receipts, with their wording."""
    messages = requested_messages(requests, senders, default_sender, default_backend)
    stored = read_or_empty(spark, receipts_path, RECEIPTS).select("message_key")
    _send(messages.join(stored, "message_key", "left_anti"), providers, receipts_path, concurrency)
    accepted = F.when(F.col("status") == SENT, True).when(F.col("status") == FAILED, False)
    wording = text_receipt(
        F.col("backend"), accepted, F.col("customer_name"), F.col("message_id"), F.col("error"), F.col("requested_backend")
    )
    return spark.read.schema(RECEIPTS).parquet(receipts_path).withColumn("text_receipt", wording)


def resend_failed_messages(
    spark: SparkSession,
    requests: DataFrame,
    attempts: DataFrame,
    senders: DataFrame,
    work_path: str,
    receipts_path: str,
    providers: Providers,
    default_sender: str,
    default_backend: str = "mock",
    concurrency: int = 8,
) -> DataFrame:
    """Send again what was never sent and failed last; one row per such message.

    Messages that an earlier run sent or logged, by the receipts, are left
    out.  A message whose request is gone is listed but not sent.
    ``work_path`` is a fresh folder for the list of messages.
    """
    stored = read_or_empty(spark, receipts_path, RECEIPTS)
    settled = stored.filter(F.col("status") != FAILED).select("message_key")
    earlier = stored.groupBy("message_key").agg(F.count("*").alias("resent"))
    failed = retry_candidates(attempts).select("message_key", "attempts").join(settled, "message_key", "left_anti")
    messages = requested_messages(requests, senders, default_sender, default_backend)
    failed.join(earlier, "message_key", "left").join(messages, "message_key", "left").write.parquet(f"{work_path}/failed")
    failed = spark.read.parquet(f"{work_path}/failed")
    run_id = _send(failed.filter("request_id is not null"), providers, receipts_path, concurrency)
    receipts = spark.read.schema(RECEIPTS).parquet(receipts_path).filter(F.col("run_id") == run_id)
    count = F.col("attempts") + F.coalesce("resent", F.lit(0)) + F.col("request_id").isNotNull().cast("long")
    return failed.select("message_key", "request_id", count.alias("attempts")).join(
        receipts.select("message_key", "backend", "status"), "message_key", "left"
    ).select("message_key", "request_id", "backend", "status", "attempts")
