"""The laws of a send plan: no limit is exceeded, and no plan ends earlier.  All senders are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from bistroflow.operators.send_plan import Capacity, sender_send_plan, shares
from bistroflow.sources.schemas import SENDERS

START = dt.datetime(2026, 1, 5, 8, tzinfo=dt.timezone.utc)
DAY = 86_400


def greedy(capacities: list[Capacity], messages: int) -> int:
    """The second of the last send when every sender sends all it may as soon as it may."""
    times = {c: [] for c in capacities}
    for second in range(10 * DAY):
        for c in capacities:
            recent = sum(t > second - DAY for t in times[c])
            times[c] += [second] * min(c.rate, c.quota - recent)
        if sum(map(len, times.values())) >= messages:
            return second


@pytest.mark.parametrize("messages", [1, 4, 5, 9, 23])
def test_no_plan_ends_earlier(messages):
    few = [Capacity("a", 2, 3), Capacity("b", 1, 5), Capacity("c", 7, 1)]
    taken = shares(messages, few)
    assert sum(taken) == messages
    ends = [(n - 1) // c.daily * DAY + (n - 1) % c.daily // c.rate for n, c in zip(taken, few) if n]
    assert max(ends) == greedy(few, messages)


def plan(spark, n, *senders):
    messages = spark.createDataFrame([(f"k{i}",) for i in range(n)], "message_key string")
    return sender_send_plan(messages, spark.createDataFrame(list(senders), SENDERS), START).collect()


def test_a_plan_keeps_every_limit(spark):
    unusable = [
        ("unverified", "ses", False, None, 1e6, 9.0), ("no password", "smtp", None, None, 1e6, 9.0), ("logs only", "mock", None, None, 1e6, 9.0),
        ("unknown quota", "ses", True, None, None, 9.0), ("too slow", "ses", True, None, 1e6, 0.5), ("unknown", "fax", None, None, 1e6, 9.0),
    ]
    rows = plan(spark, 500, ("A@example.com ", "ses", True, None, 100.9, 7.5), ("b", "smtp", None, True, 60.0, 1.0), *unusable)
    assert len({r["message_key"] for r in rows}) == len(rows) == 500
    assert {r["sender_email"] for r in rows} == {"A@example.com ", "b"}
    for sender, quota, rate in (("A@example.com ", 100, 7), ("b", 60, 1)):
        sent = sorted((r["send_at"].replace(tzinfo=dt.timezone.utc) - START).total_seconds() for r in rows if r["sender_email"] == sender)
        assert sent[0] >= 0 and max(Counter(sent).values()) <= rate
        assert all(sum(t - DAY < other <= t for other in sent) <= quota for t in set(sent))


def test_unlimited_senders_and_none(spark):
    assert {r["send_at"].replace(tzinfo=dt.timezone.utc) for r in plan(spark, 50, ("a", "ses", True, None, float("inf"), float("inf")))} == {START}
    assert {(r["sender_email"], r["send_at"]) for r in plan(spark, 3, ("a", "mock", None, None, 9.0, 9.0))} == {(None, None)}
    assert plan(spark, 0, ("a", "ses", True, None, 9.0, 9.0)) == []
