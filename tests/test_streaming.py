"""Streams equal their batch jobs across micro-batches, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bistroflow import jobs
from bistroflow.operators.segments import build_profiles
from bistroflow.plans import incremental as inc
from bistroflow.sources.schemas import TABLES
from bistroflow.sources.tables import read_table
from bistroflow.streaming import deliveries as sdl
from bistroflow.streaming import offers as sof
from bistroflow.streaming import profiles as spf
from bistroflow.streaming import visits as svs
from bistroflow.streaming.io import Batch, latest_per_key, parquet_stream, use_rocksdb_state, write_batch
from tests.compare import normalized_rows
from tests.conftest import data_dir

FOLDER = "odd"
LOG_COLUMNS = ["stream_id", "batch_id", "written_at_micros", "day"]
PARTS = 4


def split_table(name: str, target: str) -> list[str]:
    """Cut a table into PARTS files with rows in a scrambled order."""
    table = pq.read_table(os.path.join(data_dir(FOLDER), f"{name}.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    os.makedirs(target, exist_ok=True)
    paths = []
    for k in range(PARTS):
        part = table.slice(k * n // PARTS, (k + 1) * n // PARTS - k * n // PARTS)
        path = os.path.join(target, f"part-{k}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def run_in_two_arrivals(spark, scratch, name, start):
    """Land half the files, run, land the rest, run again, then run with nothing new."""
    staged = split_table(name, f"{scratch}/staged")
    source = f"{scratch}/source"
    os.makedirs(source)
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    use_rocksdb_state(spark)
    for batch in (staged[: PARTS // 2], staged[PARTS // 2 :], []):
        for path in batch:
            shutil.copy(path, source)
        stream = parquet_stream(spark, source, TABLES[name], max_files_per_trigger=1)
        start(stream, out, checkpoint)
    return out


def rows(df):
    return normalized_rows([r.asDict() for r in df.collect()], df.columns)


def same(stream_df, batch_df, key):
    got, expected = rows(stream_df), rows(batch_df.select(*stream_df.columns))
    assert len(got) == len(expected)
    assert got == expected
    assert stream_df.groupBy(*key).count().filter("count > 1").count() == 0


@pytest.mark.parametrize(
    "table, job",
    [
        ("profile_docs", jobs.ingest_profile_files),
        ("offer_events", jobs.offer_volume_by_hour),
        ("offer_events", jobs.stream_offers),
        ("profile_docs", jobs.stream_rule_campaign),
    ],
)
def test_jobs_stream_tables_of_many_files_and_empty_ones(spark, scratch, table, job):
    split_table(table, f"{scratch}/many/{table}.parquet")
    whole = job(spark, data_dir(FOLDER))
    assert rows(job(spark, f"{scratch}/many")) == rows(whole) != []
    read_table(spark, data_dir(FOLDER), table).limit(0).write.parquet(f"{scratch}/empty/{table}.parquet")
    empty = job(spark, f"{scratch}/empty")
    assert (empty.dtypes, empty.count()) == (whole.dtypes, 0)


def test_ingest_profile_files(spark, scratch):
    out = run_in_two_arrivals(spark, scratch, "profile_docs", spf.ingest_profile_files)
    typed = spark.read.parquet(f"{out}/profiles")
    same(typed.drop(*LOG_COLUMNS, "outcome", "payload"), jobs.read_profiles(spark, data_dir(FOLDER)), ["object_key", "line_no"])
    quarantined = typed.filter(F.col("outcome") == "rejected")
    assert quarantined.filter(F.size("parse_errors") == 0).count() == 0
    assert quarantined.filter(F.col("payload").isNull()).count() == 0


def test_stream_rule_campaign(spark, scratch):
    out = run_in_two_arrivals(spark, scratch, "profile_docs", spf.stream_rule_campaign)
    messages = spark.read.parquet(f"{out}/messages")
    accepted = messages.filter(F.col("outcome") == "accepted").drop(*LOG_COLUMNS, "outcome", "reasons", "payload")
    same(accepted, jobs.rule_campaign(spark, data_dir(FOLDER)), ["object_key", "line_no"])
    total = read_table(spark, data_dir(FOLDER), "profile_docs").dropDuplicates(["object_key", "line_no"]).count()
    assert messages.count() == total


def test_stream_offers(spark, scratch):
    out = run_in_two_arrivals(spark, scratch, "offer_events", sof.stream_offers)
    responses = spark.read.parquet(f"{out}/responses")
    accepted = responses.filter(F.col("outcome") == "accepted").select("event_id", "status_code", "response_body", "discount")
    same(accepted, jobs.offer_responses(spark, data_dir(FOLDER)), ["event_id"])
    rejected = responses.filter(F.col("outcome") == "rejected")
    assert rejected.groupBy("event_id").count().filter("count > 1").count() == 0


def test_offer_volume_by_hour(spark, scratch):
    out = run_in_two_arrivals(spark, scratch, "offer_events", sof.offer_volume_by_hour)
    got = sof.current_hourly_volume(spark.read.parquet(f"{out}/volume"))
    events = read_table(spark, data_dir(FOLDER), "offer_events").dropDuplicates(["event_id"]).select("event_id", "event_time")
    answered = jobs.offer_responses(spark, data_dir(FOLDER)).join(events, "event_id")
    expected = answered.groupBy(F.window("event_time", "1 hour").alias("w"), "discount").agg(F.count("*").alias("offers")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "discount", "offers"
    )
    same(got.select("window_start", "window_end", "discount", "offers"), expected, ["window_start", "discount"])


def test_dedupe_send_requests(spark, scratch):
    out = run_in_two_arrivals(spark, scratch, "send_requests", sdl.dedupe_send_requests)
    got = spark.read.parquet(f"{out}/requests").drop(*LOG_COLUMNS)
    same(got, read_table(spark, data_dir(FOLDER), "send_requests").distinct(), ["request_id"])


def test_stream_campaign_summary(spark, scratch):
    out = run_in_two_arrivals(spark, scratch, "send_attempts", sdl.stream_campaign_summary)
    per_message = latest_per_key(spark.read.parquet(f"{out}/messages"), ["campaign_id", "message_key"])
    same(sdl.summarize_messages(per_message), jobs.campaign_summary(spark, data_dir(FOLDER)), ["campaign_id"])


def test_stream_sender_quota(spark, scratch):
    out = run_in_two_arrivals(spark, scratch, "send_attempts", sdl.stream_sender_quota)
    got = latest_per_key(spark.read.parquet(f"{out}/quota"), ["sender_email", "window_start"])
    same(got.select("sender_email", "window_start", "window_end", "sent"), jobs.stream_sender_quota(spark, data_dir(FOLDER)), ["sender_email", "window_start"])


def test_stream_visit_stats(spark, scratch):
    out = run_in_two_arrivals(spark, scratch, "tickets", lambda s, o, c: svs.stream_visit_stats(spark, s, o, c))
    same(svs.current_visit_stats(spark, out), jobs.stream_visit_stats(spark, data_dir(FOLDER)), ["contact_id"])


def test_stream_deliveries(spark, scratch):
    senders = read_table(spark, data_dir(FOLDER), "senders")
    out = run_in_two_arrivals(
        spark, scratch, "send_requests",
        lambda s, o, c: sdl.stream_deliveries(spark, s, senders, o, c, jobs.DEFAULT_SENDER),
    )
    got = spark.read.parquet(f"{out}/outcomes").drop(*LOG_COLUMNS)
    batch = jobs.handle_delivery_requests(spark, data_dir(FOLDER))
    assert got.count() == batch.count()
    assert got.groupBy("request_id").count().filter("count > 1").count() == 0
    logged = got.filter(F.col("outcome") == "logged")
    assert logged.count() == batch.filter(F.col("outcome") == "logged").count()
    assert logged.select("message_key").distinct().count() == logged.count()
    fixed = ["request_id", "outcome", "success", "message", "ready"]
    not_sends = got.filter(~F.col("outcome").isin("logged", "duplicate")).select(*fixed)
    same(not_sends, batch.filter(~F.col("outcome").isin("logged", "duplicate")), ["request_id"])
    assert spark.read.parquet(f"{out}/receipts").count() == logged.count()


@pytest.mark.parametrize("runs", [1, 3])
def test_incremental_refresh_equals_full_build(spark, scratch, runs):
    path = data_dir(FOLDER)
    contacts, tickets = read_table(spark, path, "contacts"), read_table(spark, path, "tickets")
    lines, dishes = read_table(spark, path, "ticket_lines"), read_table(spark, path, "dishes")
    lo = tickets.agg(F.min("ingested_at")).first()[0]
    hi = max(tickets.agg(F.max("ingested_at")).first()[0], contacts.agg(F.max("updated_at")).first()[0])
    state = f"{scratch}/state"
    for i in range(1, runs + 1):
        until = hi if i == runs else lo + (hi - lo) * i / runs
        inc.refresh_profiles(spark, state, i, contacts, tickets, lines, dishes, until, jobs.AS_OF)
    # Repeating the last run changes nothing.
    inc.refresh_profiles(spark, state, runs + 1, contacts, tickets, lines, dishes, hi, jobs.AS_OF)
    same(inc.current_profiles(spark, state), jobs.build_profiles(spark, path), ["customer_id"])
    assert not {"item_name", "modifiers", "note"} & set(spark.read.parquet(f"{state}/lines").columns)


def test_a_new_checkpoint_keeps_stored_rows_and_never_delivers_twice(spark, scratch):
    from bistroflow.sources.schemas import SEND_REQUESTS, SENDERS

    t0 = dt.datetime(2025, 10, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up requests: the second arrival repeats one message under a new request id.
    arrivals = [[(1, "k1"), (2, "k2")], [(3, "k1"), (4, "k3")]]
    senders = spark.createDataFrame([], SENDERS)
    for i, pairs in enumerate(arrivals):
        rows = [(rid, key, "cmp", t0, None, "a@example.com", "A", "S", "B", None) for rid, key in pairs]
        spark.createDataFrame(rows, SEND_REQUESTS).coalesce(1).write.parquet(f"{scratch}/source-{i}")
        stream = parquet_stream(spark, f"{scratch}/source-{i}", TABLES["send_requests"])
        sdl.stream_deliveries(spark, stream, senders, f"{scratch}/out", f"{scratch}/checkpoint-{i}", "b@example.com")
    receipts = sorted(r["message_key"] for r in spark.read.parquet(f"{scratch}/out/receipts").collect())
    assert receipts == ["k1", "k2", "k3"]


def scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def test_outcomes_of_a_batch_read_the_receipts_once(spark, scratch, monkeypatch):
    # Made-up requests: (request_id, message_key, action, to_email), one of them twice and one without an id.
    asked = [
        (1, "k1", None, "a@example.com"), (1, "k1", None, "a@example.com"), (2, "k1", None, "a@example.com"),
        (3, None, None, "a@example.com"), (4, "k4", "cancel", None), (5, "k5", "get_status", None),
        (6, "k6", None, None), (None, "k7", None, "a@example.com"),
    ]
    at = dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(i, key, "cmp", at, action, to, "A", "S", "B", None) for i, key, action, to in asked]
    written = {}

    def write_and_count(df, path, *more):
        written[os.path.basename(path)] = scans(df)
        write_batch(df, path, *more)

    monkeypatch.setattr(sdl, "write_batch", write_and_count)
    sdl.stream_deliveries(
        spark, spark.createDataFrame(rows, TABLES["send_requests"]), spark.createDataFrame([], TABLES["senders"]), scratch, "",
        "b@example.com", run=lambda requests, _, on_batch: on_batch(requests, Batch("stream", 0)),
    )
    got = spark.read.parquet(f"{scratch}/outcomes").select("request_id", "message_key", "outcome", "success", "message", "ready")
    logged = ("logged", True, "Email logged for A (not sent)", None)
    assert sorted(map(tuple, got.collect())) == [
        (1, "k1", *logged), (2, "k1", "duplicate", None, None, None), (3, None, *logged),
        (4, "k4", "unknown_action", False, "Unknown action: cancel", None), (5, "k5", "status", None, None, True),
        (6, "k6", "rejected", False, None, None),
    ]
    assert written == {"outcomes": 1}


def tables_read(df) -> list[set[str]]:
    """The columns of each table that a plan reads, once for each time it is read."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    outputs = [leaves.apply(i).output() for i in range(leaves.size())]
    return [{o.apply(i).name() for i in range(o.size())} for o in outputs]


def test_a_refresh_reads_new_rows_once_and_builds_profiles_once(spark, scratch, monkeypatch):
    def day(n):
        return dt.datetime(2025, 9, n, 12, tzinfo=dt.timezone.utc)

    # Made-up rows: repeated ones, a deleted contact, a ticket that changes its contact, walk-ins and late versions.
    people = [(1, 1, 1, "Ann", False), (1, 1, 1, "Ann", False), (2, 1, 1, "Bo", False), (3, 1, 2, None, False), (2, 2, 9, "Bo", True)]
    contacts = [(i, v, day(at), name, None, None, f"{i}@example.com", None, "x", gone) for i, v, at, name, gone in people]
    visits = [(1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 1, 3), (3, 1, None, 3), (4, 1, 2, 3), (2, 2, 3, 9), (5, 1, 9, 9)]
    tickets = [(i, v, who, "x", "pos", "COMPLETED", day(1), None, 100, day(at)) for i, v, who, at in visits]
    lines = [(i, n, dish, "", 1, 100, None, None) for i, n, dish in [(1, 1, 7), (1, 1, 7), (2, 1, 8), (3, 1, 7), (4, 1, None), (5, 1, 8)]]
    dishes = [(7, "Soup", "x", 100, True, day(1).date()), (8, "Pie", "x", 100, True, day(1).date())]
    inputs = [
        spark.createDataFrame(rows, TABLES[name])
        for name, rows in (("contacts", contacts), ("tickets", tickets), ("ticket_lines", lines), ("dishes", dishes))
    ]
    read = {}

    def write_and_look(df, path, *more):
        read[os.path.basename(path)] = tables_read(df)
        write_batch(df, path, *more)

    monkeypatch.setattr(inc, "write_batch", write_and_look)
    for run, until in ((1, day(5)), (2, day(9)), (2, day(9))):
        inc.refresh_profiles(spark, scratch, run, *inputs, until, jobs.AS_OF)
    got = inc.current_profiles(spark, scratch)
    same(got, build_profiles(*inputs, jobs.AS_OF), ["customer_id"])
    assert {(r["customer_id"], r["favorite_dish"], r["visit_count"]) for r in got.collect()} == {(1, "Soup", 1), (3, "Pie", 1)}
    assert [name for name, tables in read.items() if any("ingested_at" in t for t in tables)] == ["tickets"]
    assert sum("display_name" in t for t in read["profiles"]) == 1
