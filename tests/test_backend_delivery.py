"""Deliveries through each sender's backend.  All people, addresses and providers are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark import cloudpickle

import tests.test_backend_delivery as here
from bistroflow.plans.backend_delivery import deliver_by_backend, resend_failed_messages
from bistroflow.sources.schemas import SEND_ATTEMPTS, SEND_REQUESTS, SENDERS

cloudpickle.register_pickle_by_value(here)
NOON = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)


class Provider:
    def __init__(self, prefix: str | None = None):
        self.prefix = prefix

    def send(self, message: dict) -> str | None:
        if "refuse" in message["to_email"]:
            raise RuntimeError("no such box")
        return self.prefix and self.prefix + message["message_key"]


def providers() -> dict[str, Provider]:
    return {"ses": Provider("s-"), "smtp": Provider(), "agentcore": Provider()}


def _request(number: int, key: str, sender: str | None, to: str | None = "ok@a.example", minute: int = 0) -> tuple:
    return number, key, "c1", NOON + dt.timedelta(minutes=minute), None, to, "Ida", "Hi", "Come", sender


def _tables(spark, requests: list[tuple]):
    senders = [
        ("ses@x.example", "ses", True, None, 9.0, 9.0),
        ("smtp@x.example", "smtp", None, True, 9.0, 9.0),
        ("bare@x.example", "smtp", None, None, 9.0, 9.0),
        ("agent@x.example", "agentcore", None, None, 9.0, 9.0),
        ("odd@x.example", "pigeon", None, None, 9.0, 9.0),
    ]
    return spark.createDataFrame(requests, SEND_REQUESTS), spark.createDataFrame(senders, SENDERS)


def _deliver(spark, requests, senders, path):
    rows = deliver_by_backend(spark, requests, senders, path, here.providers, "nobody@x.example", concurrency=2).collect()
    assert len({r.message_key for r in rows}) == len(rows)
    return {r.message_key: (r.request_id, r.backend, r.status, r.message_id, r.text_receipt) for r in rows}


def test_each_message_goes_through_its_senders_backend_once(spark, scratch):
    requests, senders = _tables(spark, [
        _request(1, "a", " SES@x.example", minute=5), _request(2, "a", "ses@x.example", minute=1),
        _request(3, "b", "ses@x.example", "refuse@a.example"),
        _request(4, "c", "smtp@x.example"), _request(5, "d", "smtp@x.example", "refuse@a.example"),
        _request(6, "e", "bare@x.example", "refuse@a.example"),
        _request(7, "f", "agent@x.example"), _request(8, "g", "agent@x.example", "refuse@a.example"),
        _request(9, "h", "odd@x.example"), _request(10, "i", None), _request(11, "j", "ses@x.example", None),
    ])
    expected = {
        "a": (2, "ses", "sent", "s-a", "Email sent to Ida - ID: s-a"),
        "b": (3, "ses", "failed", None, "Failed to send email: no such box"),
        "c": (4, "smtp", "sent", None, "Email sent to Ida via SMTP"),
        "d": (5, "smtp", "failed", None, "SMTP error: no such box"),
        "e": (6, "smtp", "logged", None, "Email logged for Ida (SMTP not configured)"),
        "f": (7, "agentcore", "sent", None, "Email sent to Ida via AgentCore"),
        "g": (8, "mock", "logged", None, "Email sent to Ida"),
        "h": (9, None, "failed", None, "Unknown email backend: pigeon"),
        "i": (10, "mock", "logged", None, "Email sent to Ida"),
    }
    assert _deliver(spark, requests, senders, f"{scratch}/receipts") == expected
    assert _deliver(spark, requests, senders, f"{scratch}/receipts") == expected


def test_failed_messages_are_sent_again_until_they_arrive(spark, scratch):
    requests, senders = _tables(spark, [_request(1, "a", "ses@x.example"), _request(2, "b", "ses@x.example", "refuse@a.example")])
    tried = [(n, key, "c1", "Ida", "ses@x.example", "ses", "ses", NOON, ok, None, None)
             for n, key, ok in [(1, "a", False), (2, "b", False), (3, "gone", False), (4, "done", True), (5, "done", False)]]
    attempts = spark.createDataFrame(tried, SEND_ATTEMPTS)

    def run(number: int) -> list[tuple]:
        rows = resend_failed_messages(
            spark, requests, attempts, senders, f"{scratch}/{number}", f"{scratch}/receipts", here.providers, "x@x.example"
        )
        return sorted(map(tuple, rows.collect()))

    assert run(1) == [("a", 1, "ses", "sent", 2), ("b", 2, "ses", "failed", 2), ("gone", None, None, None, 1)]
    assert run(2) == [("b", 2, "ses", "failed", 3), ("gone", None, None, None, 1)]


def test_no_requests_give_no_receipts(spark, scratch):
    requests, senders = _tables(spark, [])
    assert _deliver(spark, requests, senders, f"{scratch}/receipts") == {}
