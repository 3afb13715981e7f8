"""Receipts, routing, readiness, delivery reruns and the outbox.

All names, addresses, provider errors and message ids here are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from bistroflow.operators.delivery import (
    deliver_messages,
    format_structured_receipts,
    format_text_receipts,
    route_requests,
    sender_readiness,
)
from bistroflow.operators.messages import read_outbox, write_outbox
from bistroflow.operators.windows import trailing_counts
from bistroflow.plans.delivery_requests import handle_delivery_requests
from bistroflow.sources.schemas import SEND_ATTEMPTS, SEND_REQUESTS, SENDERS

T0 = dt.datetime(2025, 12, 1, 12, 0, tzinfo=dt.timezone.utc)
UNVERIFIED = "An error occurred (MessageRejected) when calling the SendEmail operation: Email address is not verified."

CASES = [
    # backend, accepted, error, requested, status, text, success, message, error_out, fix
    ("mock", None, None, "mock", "logged", "Email sent to Ann", True, "Email logged for Ann (not sent)", None, None),
    ("ses", True, None, "ses", "sent", "Email sent to Ann - ID: m-1", True, "Email sent to Ann", None, None),
    ("ses", False, UNVERIFIED, "ses", "failed", f"Failed to send email: {UNVERIFIED}", False, None,
     "Email address not verified in SES", "Run: aws ses verify-email-identity --email-address s@example.com"),
    ("ses", False, "MessageRejected: Address blacklisted.", "ses", "failed",
     "Failed to send email: MessageRejected: Address blacklisted.", False, None, "MessageRejected: Address blacklisted.", None),
    ("smtp", None, None, "smtp", "logged", "Email logged for Ann (SMTP not configured)", False, None,
     "SMTP_PASSWORD not set", "Add SMTP_PASSWORD to your environment variables"),
    ("smtp", True, None, "smtp", "sent", "Email sent to Ann via SMTP", True, "Email sent to Ann", None, None),
    ("smtp", False, "Connection unexpectedly closed", "smtp", "failed", "SMTP error: Connection unexpectedly closed",
     False, None, "Connection unexpectedly closed", None),
    ("agentcore", True, None, "agentcore", "sent", "Email sent to Ann via AgentCore", True, "Email sent to Ann", None, None),
    ("agentcore", False, None, "agentcore", "failed", "Failed to send email: Unknown error", False, None, "Unknown error", None),
    ("mock", None, "agent alias not found", "agentcore", "logged", "Email sent to Ann", True,
     "Email logged for Ann (not sent)", None, None),
    (None, None, None, "postal", "failed", "Unknown email backend: postal", False, None, "Unknown email backend: postal", None),
]


@pytest.fixture
def attempts(spark):
    rows = [
        (i, "k", "c", "Ann", "s@example.com", req, backend, T0, accepted, "m-1" if accepted else None, error)
        for i, (backend, accepted, error, req, *_rest) in enumerate(CASES)
    ]
    return spark.createDataFrame(rows, SEND_ATTEMPTS)


def test_text_receipts(attempts):
    got = {r["attempt_id"]: (r["status"], r["text_receipt"]) for r in format_text_receipts(attempts).collect()}
    for i, case in enumerate(CASES):
        assert got[i] == (case[4], case[5]), case


def test_structured_receipts(attempts):
    got = {r["attempt_id"]: r for r in format_structured_receipts(attempts).collect()}
    for i, case in enumerate(CASES):
        r = got[i]
        assert (r["success"], r["message"], r["error"], r["fix"]) == case[6:], case
        assert r["backend"] == case[0]


def requests(spark, rows):
    full = [
        (rid, key, "cmp", T0 + dt.timedelta(seconds=sec), action, to, name, subj, body, sender)
        for rid, key, sec, action, to, name, subj, body, sender in rows
    ]
    return spark.createDataFrame(full, SEND_REQUESTS)


def senders(spark):
    rows = [
        ("ok@example.com", "ses", True, None, 200.0, 1.0),
        ("No@Example.com", "ses", False, None, 200.0, 1.0),
        ("unknown@example.com", "ses", None, None, None, None),
        ("smtp@example.com", "smtp", None, False, None, None),
        ("smtp-ok@example.com", "smtp", None, True, None, None),
        ("old@example.com", "postal", None, None, None, None),
    ]
    return spark.createDataFrame(rows, SENDERS)


def test_routes(spark):
    # Made-up requests covering each route.
    reqs = requests(spark, [
        (1, "a", 0, None, "t@example.com", "Test User", "Test Email", "Hello", None),
        (2, "b", 0, "send_email", "t@example.com", "Test User", None, "Hello", None),
        (3, "c", 0, "get_status", None, None, None, None, None),
        (4, "d", 0, "cancel", None, None, None, None, None),
        (5, "e", 0, "SEND_EMAIL", "t@example.com", "T", "S", "B", None),
        (6, "f", 0, None, "", "", "", "", None),
    ])
    got = {r["request_id"]: (r["route"], list(r["missing"]), r["message"]) for r in route_requests(reqs).collect()}
    assert got[1] == ("send", [], None)
    assert got[2] == ("rejected", ["subject"], None)
    assert got[3] == ("status", [], None)
    assert got[4] == ("unknown", [], "Unknown action: cancel")
    assert got[5] == ("unknown", [], "Unknown action: SEND_EMAIL")
    assert got[6] == ("send", [], None)


def test_readiness(spark):
    reqs = requests(spark, [
        (1, "a", 0, "get_status", None, None, None, None, "ok@example.com"),
        (2, "a", 0, "get_status", None, None, None, None, " no@example.com "),
        (3, "a", 0, "get_status", None, None, None, None, "unknown@example.com"),
        (4, "a", 0, "get_status", None, None, None, None, "smtp@example.com"),
        (5, "a", 0, "get_status", None, None, None, None, "smtp-ok@example.com"),
        (6, "a", 0, "get_status", None, None, None, None, "old@example.com"),
        (7, "a", 0, "get_status", None, None, None, None, "missing@example.com"),
        (8, "a", 0, "get_status", None, None, None, None, None),
    ])
    got = {r["request_id"]: (r["backend"], r["ready"], r["fix"]) for r in sender_readiness(reqs, senders(spark), "ok@example.com").collect()}
    assert got[1] == ("ses", True, None)
    assert got[2] == ("ses", False, "Verify sender: aws ses verify-email-identity --email-address no@example.com")
    assert got[3] == ("ses", False, None)
    assert got[4] == ("smtp", False, "Set SMTP_PASSWORD environment variable")
    assert got[5] == ("smtp", True, None)
    assert got[6] == ("postal", True, None)
    assert got[7] == ("mock", True, None)
    assert got[8] == ("ses", True, None)


def test_batch_handler_delivers_each_key_once_and_reruns_send_nothing(spark, scratch):
    reqs = requests(spark, [
        (1, "k1", 5, None, "t@example.com", "Test User", "S", "B", None),
        (2, "k1", 1, None, "t@example.com", "Test User", "S", "B", None),
        (2, "k1", 1, None, "t@example.com", "Test User", "S", "B", None),
        (3, "k2", 0, "send_email", "t@example.com", "Ann", None, "B", None),
        (4, "k3", 0, "get_status", None, None, None, None, None),
        (5, "k4", 0, "cancel", None, None, None, None, None),
    ])
    receipts = f"{scratch}/receipts"
    first = {r["request_id"]: r for r in handle_delivery_requests(spark, reqs, senders(spark), f"{scratch}/run1", receipts, "ok@example.com").collect()}
    assert len(first) == 5
    assert (first[2]["outcome"], first[2]["success"], first[2]["message"]) == ("logged", True, "Email logged for Test User (not sent)")
    assert (first[1]["outcome"], first[1]["success"]) == ("duplicate", None)
    assert (first[3]["outcome"], first[3]["success"]) == ("rejected", False)
    assert (first[4]["outcome"], first[4]["ready"]) == ("status", True)
    assert (first[5]["outcome"], first[5]["message"]) == ("unknown_action", "Unknown action: cancel")
    assert spark.read.parquet(receipts).count() == 1
    again = {r["request_id"]: r["outcome"] for r in handle_delivery_requests(spark, reqs, senders(spark), f"{scratch}/run2", receipts, "ok@example.com").collect()}
    assert again[2] == "duplicate" and spark.read.parquet(receipts).count() == 1


class PickyTransport:
    """Refuses one made-up address, accepts the rest."""

    name = "ses"

    def send(self, message):
        if message["to_email"] == "c2@example.com":
            raise RuntimeError("MessageRejected: Address blacklisted.")
        return f"id-{message['message_key'][:8]}"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_trailing_counts_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = T0.replace(tzinfo=None)
    day = dt.timedelta(days=1)
    points = []
    for key in ("a", "b"):
        for _ in range(60):
            points.append((key, base + dt.timedelta(seconds=rnd.choice([0, 1, 59, 60, 3600, 86399, 86400, 86401]) + rnd.randrange(0, 3 * 86400))))
    points += [("a", base), ("a", base), ("a", base + day)]
    probes = [(k, i, t) for i, (k, t) in enumerate(points)] + [("a", 1000, base + day), ("c", 1001, base)]
    pdf = spark.createDataFrame(points, "key string, t timestamp_ntz").withColumn("t", F.col("t").cast("timestamp"))
    qdf = spark.createDataFrame(probes, "key string, probe_id bigint, at timestamp_ntz").withColumn("at", F.col("at").cast("timestamp"))
    got = {r["probe_id"]: r["n"] for r in trailing_counts(pdf, qdf, "key", 86_400_000_000).collect()}
    for key, pid, at in probes:
        expected = sum(1 for k, t in points if k == key and at - day < t <= at)
        assert got.get(pid, 0) == expected, (key, pid, at)
