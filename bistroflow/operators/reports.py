"""Reports over recorded delivery attempts and requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.receipts import FAILED, LOGGED, SENT, delivery_status, is_unverified_sender_error
from bistroflow.functions.text import normalize_address
from bistroflow.functions.timeutil import MICROS_PER_DAY, timestamp_lit, utc_date, utc_second
from bistroflow.operators.delivery import (
    MESSAGE_FIELDS,
    STATUS_ACTION,
    distinct_requests,
    readiness,
    send_requests_only,
    with_sender,
)
from bistroflow.operators.ranking import top_k_per_group
from bistroflow.operators.windows import trailing_counts


def _status(attempts: DataFrame) -> F.Column:
    return delivery_status(attempts["backend"], attempts["accepted"])


def campaign_summary(attempts: DataFrame) -> DataFrame:
    """Receipts per campaign split by status, and distinct messages."""
    status = delivery_status(F.col("backend"), F.col("accepted"))
    return attempts.groupBy("campaign_id").agg(
        F.count("*").alias("attempted"),
        F.count_if(status == SENT).alias("sent"),
        F.count_if(status == LOGGED).alias("logged"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_distinct("message_key").alias("messages"),
    )


def latest_delivery_status(attempts: DataFrame) -> DataFrame:
    """Current state of every message from all its attempts."""
    status = delivery_status(F.col("backend"), F.col("accepted"))
    latest = F.max_by(
        F.struct("attempt_id", "campaign_id", status.alias("status"), "attempted_at"),
        F.struct("attempted_at", "attempt_id"),
    )
    return attempts.groupBy("message_key").agg(
        latest.alias("_last"),
        F.count("*").alias("attempts"),
        F.coalesce(F.bool_or(status == SENT), F.lit(False)).alias("ever_sent"),
        F.min(F.when(status == SENT, F.col("attempted_at"))).alias("first_sent_at"),
    ).select(
        "message_key",
        F.col("_last.campaign_id").alias("campaign_id"),
        F.col("_last.attempt_id").alias("attempt_id"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.attempted_at").alias("last_attempt_at"),
        "attempts",
        "ever_sent",
        "first_sent_at",
    )


def retry_candidates(attempts: DataFrame, include_logged: bool = False) -> DataFrame:
    """Messages never sent whose latest attempt failed (or was only logged)."""
    wanted = [FAILED, LOGGED] if include_logged else [FAILED]
    return (
        latest_delivery_status(attempts)
        .filter(~F.col("ever_sent") & F.col("last_status").isin(*wanted))
        .select("message_key", "campaign_id", "last_status", "last_attempt_at", "attempts")
    )


def receipt_reconciliation(attempts: DataFrame, outbox: DataFrame) -> DataFrame:
    """``message_key, issue, attempts, sent, attempt_ids`` of messages whose attempts don't fit the outbox.

    ``no_message``: the outbox has no such message.  ``sent_repeatedly``: it has,
    and more than one attempt was sent.
    """
    by_key = attempts.groupBy("message_key").agg(
        F.count("*").alias("attempts"),
        F.count_if(_status(attempts) == SENT).alias("sent"),
        F.sort_array(F.collect_list("attempt_id")).alias("attempt_ids"),
    )
    written = outbox.select("message_key").distinct().withColumn("_written", F.lit(True))
    issue = F.when(F.col("_written").isNull(), F.lit("no_message")).when(F.col("sent") > 1, F.lit("sent_repeatedly"))
    return by_key.join(written, "message_key", "left").withColumn("issue", issue).filter("issue is not null").select(
        "message_key", "issue", "attempts", "sent", "attempt_ids"
    )


def daily_delivery_volume(attempts: DataFrame) -> DataFrame:
    """Attempts and distinct messages per UTC day, backend and status."""
    return attempts.groupBy(
        utc_date(F.col("attempted_at")).alias("day"),
        "backend",
        delivery_status(F.col("backend"), F.col("accepted")).alias("status"),
    ).agg(F.count("*").alias("attempts"), F.count_distinct("message_key").alias("messages"))


def top_delivery_errors(attempts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent error texts per backend."""
    counts = attempts.filter(F.col("error").isNotNull()).groupBy("backend", "error").agg(F.count("*").alias("attempts"))
    ranked = top_k_per_group(counts, ["backend"], [F.desc("attempts"), F.asc("error")], k, shard_by=["error"])
    return ranked.select("backend", "rank", "error", "attempts")


def unverified_sender_failures(attempts: DataFrame) -> DataFrame:
    """SES sends refused because the sender address is not verified, per sender."""
    failed = attempts.filter(
        (F.col("backend") == "ses")
        & ~F.coalesce(F.col("accepted"), F.lit(False))
        & F.coalesce(is_unverified_sender_error(F.col("error")), F.lit(False))
    )
    return failed.groupBy("sender_email").agg(
        F.count("*").alias("failures"), F.min("attempted_at").alias("first_at"), F.max("attempted_at").alias("last_at")
    )


def sent_attempts(attempts: DataFrame) -> DataFrame:
    """Sent attempts with the sender normalised: ``attempt_id, sender, attempted_at``."""
    return attempts.filter(delivery_status(F.col("backend"), F.col("accepted")) == SENT).select(
        "attempt_id", normalize_address(F.col("sender_email")).alias("sender"), "attempted_at"
    )


def _sender_limits(senders: DataFrame) -> DataFrame:
    return senders.select(normalize_address(F.col("sender_email")).alias("sender"), "max_24_hour", "max_send_rate")


def peak_send_rate(attempts: DataFrame, senders: DataFrame) -> DataFrame:
    """Per sender: sent attempts, busiest second and seconds above the configured rate."""
    per_second = sent_attempts(attempts).groupBy("sender", utc_second(F.col("attempted_at")).alias("second")).agg(
        F.count("*").alias("n")
    )
    joined = per_second.join(_sender_limits(senders), "sender", "left")
    return joined.groupBy("sender").agg(
        F.sum("n").alias("sent"),
        F.max("n").alias("peak_per_second"),
        F.first("max_send_rate", ignorenulls=True).alias("max_send_rate"),
        F.count_if(F.col("n") > F.col("max_send_rate")).alias("_over"),
    ).select(
        F.col("sender").alias("sender_email"),
        "sent",
        "peak_per_second",
        "max_send_rate",
        F.when(F.col("max_send_rate").isNotNull(), F.col("_over")).alias("seconds_over_rate"),
    )


def quota_breaches(attempts: DataFrame, senders: DataFrame) -> DataFrame:
    """Sent attempts that took their sender past its 24-hour quota."""
    limited = _sender_limits(senders).filter(F.col("max_24_hour").isNotNull()).select("sender", "max_24_hour")
    sends = sent_attempts(attempts).join(limited, "sender")
    counts = trailing_counts(
        sends.select("sender", F.col("attempted_at").alias("t")),
        sends.select("sender", F.col("attempt_id").alias("probe_id"), F.col("attempted_at").alias("at")),
        "sender",
        MICROS_PER_DAY,
    )
    return (
        sends.join(counts.withColumnRenamed("probe_id", "attempt_id"), "attempt_id")
        .filter(F.col("n") > F.col("max_24_hour"))
        .select(
            "attempt_id",
            F.col("sender").alias("sender_email"),
            "attempted_at",
            F.col("n").alias("sent_in_window"),
            "max_24_hour",
        )
    )


def sender_quota_usage(attempts: DataFrame, senders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per configured sender: sends in the 24 hours up to ``as_of`` and what remains."""
    end = timestamp_lit(as_of)
    recent = (
        sent_attempts(attempts)
        .filter((F.col("attempted_at") > end - F.expr("INTERVAL 24 HOURS")) & (F.col("attempted_at") <= end))
        .groupBy("sender")
        .agg(F.count("*").alias("sent_last_24_hours"))
    )
    configured = senders.select(
        "sender_email", normalize_address(F.col("sender_email")).alias("sender"), "backend", "max_24_hour", "max_send_rate"
    )
    return configured.join(recent, "sender", "left").select(
        "sender_email",
        "backend",
        "max_24_hour",
        "max_send_rate",
        F.coalesce("sent_last_24_hours", F.lit(0)).alias("sent_last_24_hours"),
        (F.col("max_24_hour") - F.coalesce("sent_last_24_hours", F.lit(0))).alias("remaining"),
    )


def answer_status_requests(
    requests: DataFrame, senders: DataFrame, attempts: DataFrame, default_sender: str, default_backend: str = "mock"
) -> DataFrame:
    """Sender status per status request, with SES quota use at request time."""
    status_rows = distinct_requests(requests).filter(F.col("action") == STATUS_ACTION)
    resolved = readiness(with_sender(status_rows, senders, default_sender, default_backend))
    is_ses = F.col("backend") == "ses"
    sends = sent_attempts(attempts)
    counts = trailing_counts(
        sends.select("sender", F.col("attempted_at").alias("t")),
        resolved.filter(is_ses).select(
            F.col("sender_email").alias("sender"), F.col("request_id").alias("probe_id"), F.col("requested_at").alias("at")
        ),
        "sender",
        MICROS_PER_DAY,
    )
    joined = resolved.join(counts.withColumnRenamed("probe_id", "request_id"), "request_id", "left")
    return joined.select(
        "request_id",
        "sender_email",
        "backend",
        "ready",
        F.when(is_ses, F.col("sender_verified")).alias("sender_verified"),
        F.when(F.col("backend") == "smtp", F.coalesce(F.col("smtp_configured"), F.lit(False))).alias("smtp_configured"),
        "fix",
        F.when(is_ses, F.col("max_24_hour")).alias("max_24_hour"),
        F.when(is_ses, F.when(F.col("_matched"), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("sent_last_24_hours"),
        F.when(is_ses, F.col("max_send_rate")).alias("max_send_rate"),
    )


def complete_send_requests(requests: DataFrame) -> DataFrame:
    """Distinct send requests carrying all four message fields."""
    complete = F.lit(True)
    for f in MESSAGE_FIELDS:
        complete = complete & F.col(f).isNotNull()
    return send_requests_only(distinct_requests(requests)).filter(complete)


def undelivered_messages(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Requested messages without any recorded attempt."""
    pending = complete_send_requests(requests).join(attempts.select("message_key"), "message_key", "left_anti")
    first = F.min_by(F.struct("campaign_id", "requested_at"), F.struct("requested_at", "request_id"))
    return pending.groupBy("message_key").agg(first.alias("_first"), F.count("*").alias("requests")).select(
        "message_key",
        F.col("_first.campaign_id").alias("campaign_id"),
        F.col("_first.requested_at").alias("first_requested_at"),
        "requests",
    )


def messages_per_address(requests: DataFrame) -> DataFrame:
    """Inboxes receiving more than one distinct message in a campaign."""
    sends = send_requests_only(distinct_requests(requests)).filter(F.col("to_email").isNotNull())
    return (
        sends.groupBy("campaign_id", normalize_address(F.col("to_email")).alias("address"))
        .agg(F.count_distinct("message_key").alias("messages"), F.count("*").alias("requests"))
        .filter(F.col("messages") > 1)
    )


def approx_distinct_recipients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact send requests and estimated distinct addresses per campaign."""
    sends = send_requests_only(distinct_requests(requests))
    return sends.groupBy("campaign_id").agg(
        F.count("*").alias("exact_requests"),
        F.approx_count_distinct(normalize_address(F.col("to_email")), rsd).cast("double").alias("recipients"),
    )


def campaign_funnel(latest_replies: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per campaign: drafted and usable replies, messages and their final state."""
    drafted = latest_replies.groupBy("campaign_id").agg(
        F.count("*").alias("drafted"), F.count_if(F.col("usable")).alias("usable")
    )
    status = delivery_status(F.col("backend"), F.col("accepted"))
    per_message = attempts.groupBy("campaign_id", "message_key").agg(
        F.bool_or(status == SENT).alias("_sent"), F.bool_or(status == LOGGED).alias("_logged")
    )
    final = F.when(F.col("_sent"), F.lit(SENT)).when(F.col("_logged"), F.lit(LOGGED)).otherwise(F.lit(FAILED))
    delivered = per_message.withColumn("_final", final).groupBy("campaign_id").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("_final") == SENT).alias("sent"),
        F.count_if(F.col("_final") == LOGGED).alias("logged"),
        F.count_if(F.col("_final") == FAILED).alias("failed"),
    )
    joined = drafted.join(delivered, "campaign_id", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "campaign_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("drafted", "usable", "messages", "sent", "logged", "failed")],
    )
