"""No message key is delivered twice and no receipt is lost, whatever happens to streams.

All requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from bistroflow.sources.schemas import SEND_REQUESTS, SENDERS
from bistroflow.streaming import deliveries, ledger
from bistroflow.streaming.io import Batch, latest_per_key, parquet_stream, read_table_log, write_batch
from bistroflow.streaming.ledger import CUT_OFF, RECEIPTS

SENDER = "desk@example.com"


class Recorder:
    """Notes every send in a folder; stops its task at an address with ``stop``, the first time."""

    def __init__(self, folder: str):
        self.folder = folder

    def send(self, message: dict) -> str | None:
        name = f"{self.folder}/{message['message_key']}"
        with open(name, "a") as sent:
            sent.write("sent\n")
        if message["to_email"].startswith("stop"):
            raise KeyboardInterrupt
        if message["to_email"].startswith("refuse"):
            raise RuntimeError("refused")
        return f"id-{message['message_key']}"


@pytest.fixture
def desk(spark, scratch):
    return Desk(spark, scratch)


class Desk:
    def __init__(self, spark, scratch):
        self.spark, self.scratch, self.files = spark, scratch, 0
        os.makedirs(f"{scratch}/sent")
        os.makedirs(f"{scratch}/requests")
        self.senders = spark.createDataFrame([(SENDER, "ses", True, None, 10.0, 1.0)], SENDERS)

    def arrive(self, *requests):
        """Each request is ``(request_id, message_key)``, with an action or address if it isn't plain."""
        rows = []
        for request_id, key, *more in requests:
            what = {"action": None, "to": "guest@example.com", "day": 1} | (more[0] if more else {})
            at = dt.datetime(2025, 10, what["day"], 12, tzinfo=dt.timezone.utc)
            rows.append((request_id, key, "cmp", at, what["action"], what["to"], "Guest", "Hello", "Come back", None))
        self.files += 1
        staged = f"{self.scratch}/staged-{self.files}"
        self.spark.createDataFrame(rows, SEND_REQUESTS).coalesce(1).write.parquet(staged)
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        shutil.copy(f"{staged}/{part}", f"{self.scratch}/requests/{self.files}.parquet")

    def run(self, checkpoint: str):
        folder = f"{self.scratch}/sent"
        stream = parquet_stream(self.spark, f"{self.scratch}/requests", SEND_REQUESTS, max_files_per_trigger=1)
        deliveries.stream_backend_deliveries(
            self.spark, stream, self.senders, f"{self.scratch}/out", f"{self.scratch}/{checkpoint}", lambda: {"ses": Recorder(folder)}, SENDER
        )

    def sends(self) -> dict[str, int]:
        folder = f"{self.scratch}/sent"
        return {key: len(open(f"{folder}/{key}").readlines()) for key in os.listdir(folder)}

    def receipts(self) -> Counter:
        return Counter(r["message_key"] for r in read_table_log(self.spark, f"{self.scratch}/out/receipts", RECEIPTS).collect())

    def answers(self) -> dict[int, tuple]:
        rows = read_table_log(self.spark, f"{self.scratch}/out/outcomes", deliveries.ANSWER_SCHEMA).collect()
        assert len(rows) == len({r["request_id"] for r in rows})
        return {r["request_id"]: (r["outcome"], r["success"], r["error"]) for r in rows}


def test_checkpoints_that_take_turns_send_each_key_once(desk):
    desk.arrive((1, "k1"), (1, "k1"), (2, "k1"))
    desk.run("old")
    desk.arrive((3, "k2"), (4, "k1"), (5, "k3", {"to": "refuse@example.com"}))
    desk.run("new")
    desk.arrive((6, "k4", {"day": 9}), (3, "k2"), (7, "k3"))
    desk.run("old")  # the older checkpoint hasn't seen the second file yet
    desk.run("new")
    assert desk.sends() == {"k1": 1, "k2": 1, "k3": 1, "k4": 1} == dict(desk.receipts())
    sent, refused, again = ("sent", True, None), ("failed", False, "refused"), ("duplicate", None, None)
    assert desk.answers() == {1: sent, 2: again, 3: sent, 4: again, 5: refused, 6: sent, 7: again}


def test_a_deleted_checkpoint_loses_and_repeats_nothing(desk):
    desk.arrive((1, "k1"), (2, "k2"), (3, "k9", {"action": "cancel"}))
    desk.run("stream")
    before = desk.answers()
    shutil.rmtree(f"{desk.scratch}/stream")
    desk.arrive((4, "k2"), (5, "k3"))
    desk.run("stream")
    assert desk.sends() == {"k1": 1, "k2": 1, "k3": 1} == dict(desk.receipts())
    assert before == {1: ("sent", True, None), 2: ("sent", True, None), 3: ("unknown_action", False, "Unknown action: cancel")}
    assert desk.answers() == before | {4: ("duplicate", None, None), 5: ("sent", True, None)}


@pytest.mark.parametrize("resume", ["stream", "another"])
def test_a_send_that_was_cut_off_is_reported_and_not_repeated(desk, resume):
    desk.arrive((1, "k1", {"to": "stop@example.com"}))
    with pytest.raises(PySparkException):
        desk.run("stream")
    assert desk.sends() == {"k1": 1} and not desk.receipts()
    desk.arrive((2, "k1"), (3, "k2"))
    desk.run(resume)
    assert desk.sends() == {"k1": 1, "k2": 1} == dict(desk.receipts())
    assert desk.answers() == {1: ("failed", False, CUT_OFF), 2: ("duplicate", None, None), 3: ("sent", True, None)}


def test_the_row_written_last_wins_over_any_batch_number(spark):
    rows = [("a", 1, 10, "new", 0), ("a", 2, 5, "old", 900), ("b", 3, 5, "old", 900)]
    log = spark.createDataFrame(rows, "key string, n int, written_at_micros long, stream_id string, batch_id long")
    assert {(r["key"], r["n"]) for r in latest_per_key(log, ["key"]).collect()} == {("a", 1), ("b", 3)}


def passed_by_anti_joins(node) -> set[str]:
    """Names of the columns that come out of the anti joins of a plan."""
    inner = [passed_by_anti_joins(node.children().apply(i)) for i in range(node.children().size())]
    own = node.output() if node.nodeName() == "Join" and node.joinType().toString() == "LeftAnti" else None
    return set().union(*inner, {own.apply(i).name() for i in range(own.size())} if own else set())


def test_claiming_compares_keys_only_and_reads_back_no_claim_it_just_made(spark, scratch, monkeypatch):
    compared, read_again = [], []

    def write_and_look(df, path, batch, *more):
        plan = df._jdf.queryExecution().optimizedPlan()
        if path.endswith("claims"):
            compared.append(passed_by_anti_joins(plan))
        elif passed_by_anti_joins(plan):  # claims without a receipt
            read_again.extend(f for f in df.inputFiles() if f"batch_id={batch.number}/" in f)
        write_batch(df, path, batch, *more)

    monkeypatch.setattr(ledger, "write_batch", write_and_look)
    at = dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)
    batches = [[(1, "k1"), (2, "k1"), (3, None), (4, None), (None, "k5")], [(5, "k1"), (6, None), (7, "k2"), (8, "k5")]]
    receipts = []
    for number, pairs in enumerate(batches):
        rows = [(i, key, "cmp", at, None, "guest@example.com", "Guest", "Hello", "Come back", SENDER) for i, key in pairs]
        got = ledger.deliver_once(
            spark, spark.createDataFrame(rows, SEND_REQUESTS), scratch, Batch("stream", number),
            lambda chosen: chosen.selectExpr("*", "'mock' as requested_backend", "false as smtp_configured"),
        )
        receipts.append({(r["request_id"], r["message_key"], r["status"]) for r in got.collect()})
    assert receipts == [{(1, "k1", "logged"), (3, None, "logged")}, {(6, None, "logged"), (7, "k2", "logged"), (8, "k5", "logged")}]
    assert compared[1] and compared[1] <= {"message_key", "request_id", "requested_at"}
    assert read_again == []
