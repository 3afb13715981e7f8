"""Periods in which a sender's messages kept failing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.receipts import FAILED, SENT, delivery_status
from bistroflow.functions.text import normalize_address
from bistroflow.operators.windows import running_counts

MIN_FAILURES = 3


def sender_outages(attempts: DataFrame, min_failures: int = MIN_FAILURES, work_path: str | None = None) -> DataFrame:
    """One row for each run of at least ``min_failures`` failed attempts of a sender with none sent in between.

    ``ended_at`` is when the sender's next message was sent, NULL if none was.
    ``unsent`` counts the run's messages that no sender ever sent.  Attempts that
    were only logged say nothing about a sender and are left out.  A run is told
    by the number of messages sent before it, so a sender with very many attempts
    is spread over tasks.
    """
    status = delivery_status(F.col("backend"), F.col("accepted"))
    tried = attempts.select(
        "attempt_id", "message_key", "attempted_at", normalize_address(F.col("sender_email")).alias("sender_email"), (status == SENT).alias("sent")
    ).filter(status.isin(SENT, FAILED))
    counted = running_counts(tried, "sender_email", ["attempted_at", "attempt_id"], "sent", work_path)
    # The message that ends a run is counted itself, but belongs to the run before it.
    runs = counted.withColumn("run", F.col("running") - F.col("sent").cast("int"))
    arrived = counted.filter("sent").select("message_key").distinct().withColumn("arrived", F.lit(True))
    failures = runs.filter(~F.col("sent"))
    order = F.struct("attempted_at", "attempt_id")
    per_run = runs.groupBy("sender_email", "run").agg(
        F.count_if(~F.col("sent")).alias("failures"),
        F.min(F.when(~F.col("sent"), order)).alias("first"),
        F.min(F.when(F.col("sent"), F.col("attempted_at"))).alias("ended_at"),
    ).filter(F.col("failures") >= min_failures)
    messages = (
        failures.select("sender_email", "run", "message_key").distinct().join(arrived, "message_key", "left")
        .groupBy("sender_email", "run").agg(F.count("*").alias("messages"), F.count_if(F.col("arrived").isNull()).alias("unsent"))
    )
    return per_run.join(messages, ["sender_email", "run"]).select(
        F.col("first.attempt_id").alias("first_attempt_id"), "sender_email", F.col("first.attempted_at").alias("started_at"),
        "ended_at", "failures", "messages", "unsent",
    )
