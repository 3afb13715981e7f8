"""When and through which sender each message of a campaign goes out.

A sender may send so many messages in any second and so many in any 24 hours.
Sending as early as allowed means a burst at the full rate until the daily quota
is used up, and the same burst again every 24 hours; no other order gets more out
by any time.  So what a sender can send by a given time has a formula.  Its
inverse over all senders gives the earliest end of the campaign, each sender's
share, and the time of each message from its position.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bistroflow.functions.timeutil import MICROS_PER_SECOND, as_utc_timestamp
from bistroflow.operators.delivery import readiness

SENDING_BACKENDS = ("ses", "smtp", "agentcore")
SECONDS_PER_DAY = 86_400
ROWS_PER_SLOT = 50_000


@dataclass(frozen=True)
class Capacity:
    """What one sender may send: ``rate`` messages a second, ``quota`` in 24 hours."""

    sender_email: str
    rate: int
    quota: int

    @property
    def daily(self) -> int:
        return min(self.quota, self.rate * SECONDS_PER_DAY)

    def sendable(self, seconds: int) -> int:
        """Messages sent at most in the first ``seconds`` seconds."""
        days, rest = divmod(seconds, SECONDS_PER_DAY)
        return days * self.daily + min(self.daily, rest * self.rate)


def usable_senders(senders: DataFrame) -> list[Capacity]:
    """Senders that are ready, send for real and have both limits; a company has few."""
    ready = readiness(senders).filter(
        F.col("backend").isin(*SENDING_BACKENDS) & F.col("ready") & (F.col("max_24_hour") >= 1) & (F.col("max_send_rate") >= 1)
    )
    # Limits beyond any campaign, infinite ones included, are cut to a whole number.
    whole = [F.least(F.col(c), F.lit(1e15)).cast("long") for c in ("max_send_rate", "max_24_hour")]
    return [Capacity(*row) for row in ready.select("sender_email", *whole).orderBy("sender_email").collect()]


def shares(messages: int, senders: list[Capacity]) -> list[int]:
    """How many messages each sender takes so that all are out as early as possible."""
    low, high = 0, 1
    while sum(s.sendable(high) for s in senders) < messages:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if sum(s.sendable(middle) for s in senders) >= messages else (middle, high)
    found, left = [], messages
    for sender in senders:
        found.append(min(sender.sendable(high), left))
        left -= found[-1]
    return found


def with_position(rows: DataFrame, key: str) -> DataFrame:
    """Number ``rows`` from 0 without gaps as ``position``; ``key`` is unique.

    Rows are dealt into slots by a hash of the key and numbered in each slot, so
    no task sees more than a slot.
    """
    slots = rows.count() // ROWS_PER_SLOT + 1
    dealt = rows.withColumn("_slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    earlier = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_slot").count()  # one row for each slot
    offsets = sizes.select("_slot", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_slot").orderBy(key)) - 1
    return dealt.withColumn("_place", place).join(offsets, "_slot").withColumn("position", F.col("_before") + F.col("_place")).drop(
        "_slot", "_before", "_place"
    )


def sender_send_plan(messages: DataFrame, senders: DataFrame, start: dt.datetime | str) -> DataFrame:
    """``message_key, sender_email, send_at`` for every message, from ``start`` on.

    ``messages`` is a written table, as it is read twice.  Sender and time are NULL
    if no sender can be used.
    """
    keys = messages.select("message_key")
    able = usable_senders(senders)
    if not able:
        return keys.select("message_key", F.lit(None).cast("string").alias("sender_email"), F.lit(None).cast("timestamp").alias("send_at"))
    plan, first = [], 0
    for sender, share in zip(able, shares(keys.count(), able)):
        plan.append((first, sender.sender_email, sender.rate, sender.daily))
        first += share
    plan = F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(row, ("first", "sender_email", "rate", "daily"))]) for row in plan])
    # The last sender that starts at or before a position; one without a share starts where the next one does.
    sender = F.try_element_at(F.filter(plan, lambda s: s["first"] <= F.col("position")), F.lit(-1))
    placed = with_position(keys, "message_key").withColumn("sender", sender)
    turn = F.col("position") - F.col("sender.first")
    day, in_day = F.floor(turn / F.col("sender.daily")), turn % F.col("sender.daily")
    seconds = day * SECONDS_PER_DAY + F.floor(in_day / F.col("sender.rate"))
    micros = F.unix_micros(F.lit(as_utc_timestamp(start))) + seconds * MICROS_PER_SECOND
    return placed.select("message_key", "sender.sender_email", F.timestamp_micros(micros).alias("send_at"))
