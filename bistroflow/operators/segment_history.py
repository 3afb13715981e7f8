"""Segments over time, and what they say about win-back messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bistroflow.functions.keys import message_key
from bistroflow.functions.receipts import SENT
from bistroflow.functions.timeutil import MICROS_PER_DAY, as_date, as_utc_timestamp, utc_date
from bistroflow.operators.delivery import with_status
from bistroflow.operators.segments import LAPSED_AFTER, segment_of


def segment_history(contacts: DataFrame, visit_rows: DataFrame, last_day: dt.date | str, lapsed_after: int = LAPSED_AFTER) -> DataFrame:
    """``contact_id, segment, valid_from, valid_to``: from which day to which each contact was in a segment.

    On every day up to ``last_day`` this agrees with the segments assigned as of
    that day; ``valid_to`` is NULL for what holds on ``last_day``.  A segment can
    only change on days with a saved contact version or a visit, and when a diner
    lapses.  There is one row for each such day, however many visits it has, so
    a contact's days stay few.
    """
    day = F.col("day")
    no_version = F.lit(None).cast("struct<version:bigint,is_deleted:boolean>").alias("saved")
    saved = contacts.select(
        "contact_id", utc_date(F.col("updated_at")).alias("day"), F.struct("version", "is_deleted").alias("saved"), F.lit(0).alias("visits")
    )
    visited = visit_rows.groupBy("contact_id", utc_date(F.col("opened_at")).alias("day")).agg(F.count("*").alias("visits"))
    lapses = visited.select("contact_id", F.date_add("day", lapsed_after + 1).alias("day"), no_version, F.lit(0).alias("visits"))
    days = (
        saved.unionByName(visited.withColumn("saved", no_version)).unionByName(lapses)
        .filter(day <= F.lit(as_date(last_day)))
        .groupBy("contact_id", "day")
        .agg(F.max("saved").alias("saved"), F.sum("visits").alias("visits"))
    )
    by_day = Window.partitionBy("contact_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    known = days.select(
        "contact_id", "day",
        F.max("saved").over(so_far).alias("saved"),
        F.sum("visits").over(so_far).alias("visits"),
        F.max(F.when(F.col("visits") > 0, day)).over(so_far).alias("last_visit"),
    )
    segment = F.when(~F.col("saved.is_deleted"), segment_of(F.col("visits"), F.datediff("day", "last_visit"), lapsed_after))
    labelled = known.select("contact_id", "day", segment.alias("segment"))
    changes = labelled.withColumn("_changed", ~F.lag("segment").over(by_day).eqNullSafe(F.col("segment"))).filter("_changed")
    return changes.withColumn("valid_to", F.date_sub(F.lead("day").over(by_day), 1)).filter("segment is not null").select(
        "contact_id", "segment", day.alias("valid_from"), "valid_to"
    )


def segment_on(history: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of ``days`` (``contact_id``, ``day`` and more) whose contact has a segment on its day, with it."""
    held = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    return days.join(history, "contact_id").filter(held).drop("valid_from", "valid_to")


def lapsed_winback_effect(
    history: DataFrame, visit_rows: DataFrame, attempts: DataFrame, campaign_id: str, data_end: dt.datetime | str, days: int = 30
) -> DataFrame:
    """Visits in the ``days`` after a campaign's message against those of contacts who got none, by segment.

    ``history`` is a :func:`segment_history`.  A contact's time starts with its
    first sent message, for others with the campaign's first one, and its segment
    is that of the day before.  Contacts whose time ends after ``data_end`` are
    left out, as their visits aren't all known.
    """
    sent = with_status(attempts).filter(F.col("status") == SENT)
    campaign_start = sent.filter(F.col("campaign_id") == campaign_id).agg(F.min("attempted_at").alias("campaign_start"))
    contacts = history.select("contact_id").distinct()
    keys = contacts.withColumn("message_key", message_key(F.lit(campaign_id), F.col("contact_id")))
    first_sent = sent.groupBy("message_key").agg(F.min("attempted_at").alias("first_sent"))
    starts = (
        keys.join(first_sent, "message_key", "left")
        .join(F.broadcast(campaign_start), how="cross")  # one row
        .select("contact_id", F.col("first_sent").isNotNull().alias("messaged"), F.coalesce("first_sent", "campaign_start").alias("start"))
        .filter(F.col("start") + F.expr(f"interval {days * 24} hours") <= F.lit(as_utc_timestamp(data_end)))
        .withColumn("day", F.date_sub(utc_date(F.col("start")), 1))
    )
    followed = segment_on(history, starts)
    after = F.unix_micros("opened_at") - F.unix_micros("start")
    returned = (
        visit_rows.select("contact_id", "opened_at").join(followed.select("contact_id", "start"), "contact_id")
        .filter((after > 0) & (after <= days * MICROS_PER_DAY))
        .groupBy("contact_id").agg(F.count("*").alias("visits"))
    )
    return (
        followed.join(returned, "contact_id", "left")
        .groupBy("segment", "messaged")
        .agg(
            F.count("*").alias("contacts"),
            F.count("visits").alias("returned"),
            F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"),
            (F.count("visits") / F.count("*")).alias("return_rate"),
        )
    )
