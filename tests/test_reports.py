"""Households, approximate reports and offer events checked against brute force.

The offer-event texts in the last test are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from bistroflow import jobs
from bistroflow.operators.offers import offer_responses, parse_offer_events
from bistroflow.sources.schemas import OFFER_EVENTS
from tests.compare import duckdb_over
from tests.conftest import data_dir

WS = "".join(chr(c) for c in [*range(9, 14), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_households_are_connected_components(spark, folder):
    con = duckdb_over(data_dir(folder))
    current = con.execute(
        "SELECT contact_id, email, phone FROM contacts "
        "QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY version DESC) = 1 AND NOT is_deleted"
    ).fetchall()
    parent = {cid: cid for cid, _, _ in current}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners: dict[str, int] = {}
    for cid, email, phone in current:
        keys = []
        if email is not None:
            addr = email.strip(WS).lower()
            if "@" in addr:
                keys.append("e:" + addr)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if digits:
                keys.append("p:" + digits)
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    groups: dict[int, list[int]] = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    expected = {cid: (min(members), len(members)) for members in groups.values() for cid in members}
    got = {r["contact_id"]: (r["household_id"], r["household_size"]) for r in jobs.household_groups(spark, data_dir(folder)).collect()}
    assert got == expected


def test_approx_distinct_recipients_within_five_percent(spark):
    path = data_dir("sf0.01")
    exact = duckdb_over(path).execute(
        "SELECT campaign_id, count(*), count(DISTINCT lower(trim(to_email))) FROM "
        "(SELECT DISTINCT ON (request_id) * FROM send_requests WHERE coalesce(action, 'send_email') = 'send_email') GROUP BY 1"
    ).fetchall()
    got = {r["campaign_id"]: r for r in jobs.approx_distinct_recipients(spark, path).collect()}
    assert set(got) == {c for c, _, _ in exact}
    for campaign, requests, recipients in exact:
        assert got[campaign]["exact_requests"] == requests
        assert abs(got[campaign]["recipients"] - recipients) <= 0.05 * recipients


def test_approx_dish_reach_within_five_percent(spark):
    path = data_dir("sf0.01")
    exact = duckdb_over(path).execute(
        """
        WITH latest AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY version DESC) = 1),
        v AS (SELECT ticket_id, contact_id FROM latest WHERE state = 'COMPLETED' AND contact_id IS NOT NULL),
        l AS (SELECT DISTINCT ON (ticket_id, line_no) * FROM ticket_lines WHERE quantity > 0)
        SELECT d.dish_name, count(*), count(DISTINCT v.contact_id)
        FROM l JOIN dishes d ON l.dish_id = d.dish_id JOIN v ON l.ticket_id = v.ticket_id GROUP BY 1
        """
    ).fetchall()
    got = {r["dish_name"]: r for r in jobs.approx_dish_reach(spark, path).collect()}
    assert set(got) == {d for d, _, _ in exact}
    for dish, lines, diners in exact:
        assert got[dish]["lines"] == lines
        assert abs(got[dish]["diners"] - diners) <= 0.05 * diners


def test_frequent_dishes_respect_the_share_bounds(spark):
    path = data_dir("sf0.01")
    counts = duckdb_over(path).execute(
        "WITH l AS (SELECT DISTINCT ON (ticket_id, line_no) * FROM ticket_lines WHERE quantity > 0) "
        "SELECT d.dish_name, count(*) FROM l JOIN dishes d ON l.dish_id = d.dish_id GROUP BY 1"
    ).fetchall()
    total = sum(n for _, n in counts)
    got = {r["dish_name"]: r for r in jobs.approx_frequent_dishes(spark, path).collect()}
    true = dict(counts)
    for dish, n in true.items():
        if n >= 0.01 * total:
            assert dish in got
    for dish, row in got.items():
        assert true[dish] >= (0.01 - 0.002) * total
        assert abs(row["est_lines"] - true[dish]) <= 0.002 * total
        assert abs(row["share"] - row["est_lines"] / total) < 1e-9


def _rank_ok(values: list[int], q: float, v: int) -> bool:
    below = sum(1 for x in values if x < v) / len(values)
    at_or_below = sum(1 for x in values if x <= v) / len(values)
    return v in values and below <= q + 0.01 and at_or_below >= q - 0.01


def test_latency_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    frame = pd.read_parquet(f"{path}/completions.parquet")
    got = {r["campaign_id"]: r for r in jobs.completion_latency_quantiles(spark, path).collect()}
    for campaign, group in frame.groupby("campaign_id"):
        values = group["latency_ms"].tolist()
        row = got[campaign]
        assert row["calls"] == len(values) and row["failed"] == group["error"].notna().sum()
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, q, row[col]), (campaign, col)


def test_recency_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    segments = pd.DataFrame([r.asDict() for r in jobs.assign_segments(spark, path).collect()])
    got = {r["segment"]: r for r in jobs.approx_recency_quantiles(spark, path).collect()}
    seen = segments[segments["days_since_visit"].notna()]
    for segment, group in seen.groupby("segment"):
        values = [int(v) for v in group["days_since_visit"]]
        assert got[segment]["contacts"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, got[segment][col])


T0 = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def events(spark, texts):
    return spark.createDataFrame([(i + 1, T0, T0, "web", t) for i, t in enumerate(texts)], OFFER_EVENTS)


def test_offer_event_cases(spark):
    texts = [
        '{"customer":{"name":"Ann Lee","segment":"loyal","days_since_visit":61}}',
        '{"customer":{"segment":"re-engagement"}}',
        None,
        "{}",
        '{"customer":{}}',
        '{"customer":null}',
        "oops",
        "[]",
        '{"customer":5}',
        '{"customer":{"days_since_visit":"x"}}',
    ]
    frame = events(spark, texts)
    parsed = {r["event_id"]: list(r["parse_errors"]) for r in parse_offer_events(frame).collect()}
    assert parsed[7] == ["not_object"] and parsed[8] == ["not_object"]
    assert parsed[9] == ["customer_not_object"] and parsed[10] == ["bad_type:days_since_visit"]
    assert all(parsed[i] == [] for i in (1, 2, 3, 4, 5, 6))
    answered, rejected = offer_responses(frame.unionByName(frame))
    got = {r["event_id"]: r for r in answered.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert sorted(r["event_id"] for r in rejected.collect()) == [7, 8, 9, 10]
    first = json.loads(got[1]["response_body"])
    assert first["discount"] == "25" and "0 visits" in first["body"] and first["subject"].startswith("VIP 25% off for Ann")
    assert json.loads(got[2]["response_body"])["subject"] == "We miss your your favorite dish, Valued!"
    for i in (3, 4, 5, 6):
        body = json.loads(got[i]["response_body"])
        assert body["discount"] == "30" and body["subject"] == "Come back soon, Valued!"
        assert got[i]["status_code"] == 200 and got[i]["discount"] == 30
