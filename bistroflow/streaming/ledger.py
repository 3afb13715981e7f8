"""A delivery ledger: each message key is claimed, then sent, then recorded.

``claims`` holds every message that a micro-batch decided to send, written before
anything is sent; ``receipts`` holds what became of it.  A key that has a claim
is never claimed again, by whatever stream.  A claim without a receipt is a
message whose sending was cut off: nobody knows whether it went out, so it is
recorded as failed and not sent again.  An explicit retry can pick it up.

Streams may stop, resume in any order and lose their checkpoints, but only one
at a time may use a ledger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.functions.receipts import FAILED
from bistroflow.plans.backend_delivery import Providers, attempt
from bistroflow.plans.delivery_requests import first_request_per_key
from bistroflow.session import ship_code_with_tasks
from bistroflow.streaming.io import BATCH, STREAM, Batch, read_table_log, write_batch

CLAIMS = (
    "message_key string, campaign_id string, request_id bigint, customer_name string, to_email string, subject string, "
    "body string, sender_email string, requested_backend string, smtp_configured boolean"
)
RECEIPTS = (
    "message_key string, campaign_id string, request_id bigint, customer_name string, sender_email string, "
    "requested_backend string, backend string, status string, message_id string, error string, attempted_at timestamp"
)
COPIED = ["message_key", "campaign_id", "request_id", "customer_name", "sender_email", "requested_backend"]
CUT_OFF = "Sending was cut off; the message may have been sent"


def _no_providers() -> dict:
    return {}


def deliver_once(
    spark: SparkSession,
    sends: DataFrame,
    path: str,
    batch: Batch,
    prepare: Callable[[DataFrame], DataFrame],
    providers: Providers | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Deliver the message keys of ``sends`` that nobody has claimed; receipts of these requests.

    ``sends`` holds complete send requests, and of one key the earliest is
    taken.  ``prepare`` adds ``sender_email``, ``requested_backend`` and
    ``smtp_configured`` to the chosen ones.  Without ``providers`` only backends
    that log can be used.  A batch that runs again after a failure finds its
    claims and sends nothing more.
    """
    # Both tables as they are before this call sends anything.
    claims = read_table_log(spark, f"{path}/claims", CLAIMS)
    receipts = read_table_log(spark, f"{path}/receipts", RECEIPTS).select("request_id")
    ours = sends.select("request_id")
    left_over = claims.join(ours, "request_id", "left_semi").join(receipts, "request_id", "left_anti")

    if claims.filter(batch.wrote()).isEmpty():
        # Keys are compared without the texts, which are joined to the chosen requests only.
        asked = sends.select("message_key", "request_id", "requested_at")
        free = asked.join(claims.select("message_key"), "message_key", "left_anti")
        chosen = sends.join(first_request_per_key(free).select("request_id"), "request_id", "left_semi")
        # One file for each task that will send.
        claimed = prepare(chosen).select(*_columns(CLAIMS)).repartition(concurrency)
        write_batch(claimed, f"{path}/claims", batch)
        own_files = spark.newSession()
        own_files.conf.set("spark.sql.files.openCostInBytes", own_files.conf.get("spark.sql.files.maxPartitionBytes"))
        written = read_table_log(own_files, f"{path}/claims", CLAIMS).filter(batch.wrote())
        _send(written, path, batch, providers, cut_off=False)

    _send(left_over, path, batch, providers, cut_off=True)
    return read_table_log(spark, f"{path}/receipts", RECEIPTS).join(ours, "request_id", "left_semi").drop(STREAM, BATCH)


def _columns(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _send(chosen: DataFrame, path: str, batch: Batch, providers: Providers | None, cut_off: bool) -> None:
    """Record a receipt for each chosen claim; with ``cut_off`` without sending anything.

    Claims are read from their files straight into the tasks that send.  With no
    shuffle in between, a task runs a second time only if it failed itself, and
    then it must not send again.
    """
    make = providers or _no_providers

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        interrupted = cut_off or TaskContext.get().attemptNumber() > 0
        ready = make()
        for rows in batches:
            out = []
            for message in rows.to_dict("records"):
                backend = message["requested_backend"]
                if interrupted and backend in ready and (backend != "smtp" or message["smtp_configured"]):
                    result = backend, FAILED, None, CUT_OFF
                else:
                    result = attempt(message, ready)
                out.append((*(message[c] for c in COPIED), *result, dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(out, columns=_columns(RECEIPTS)).astype({"attempted_at": "datetime64[us, UTC]"})

    ship_code_with_tasks()
    receipts = chosen.select(*_columns(CLAIMS)).mapInPandas(send_all, RECEIPTS)
    write_batch(receipts.withColumn("cut_off", F.lit(cut_off)), f"{path}/receipts", batch, ["cut_off"])
