"""Forecasts, receipts against the outbox, stored owners of messages, and drafting that goes on.

All rows that aren't read from the test tables are made up.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from bistroflow import jobs
from bistroflow.operators.reports import receipt_reconciliation
from bistroflow.operators.return_visits import predict_return_visits
from bistroflow.operators.visits import visits
from bistroflow.plans.drafting import resume_drafting
from bistroflow.sources.schemas import COMPLETIONS, SEND_ATTEMPTS
from bistroflow.sources.tables import read_table
from tests.conftest import data_dir

T0 = dt.datetime(2025, 12, 1, 9, tzinfo=dt.timezone.utc)


def test_return_forecast_beats_the_overall_share_and_never_looks_ahead(spark, scratch):
    tickets, as_of = read_table(spark, data_dir("sf0.1"), "tickets"), jobs.FORECAST_DATE
    forecast = predict_return_visits(visits(tickets), as_of, f"{scratch}/all").toPandas().set_index("contact_id")["return_probability"]
    known = tickets.filter(F.col("opened_at") < F.lit(dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)))
    blind = predict_return_visits(visits(known), as_of, f"{scratch}/known").toPandas().set_index("contact_id")["return_probability"]
    assert forecast.between(0, 1).all() and forecast.index.is_unique
    assert (forecast - blind.loc[forecast.index]).abs().max() < 1e-6 and len(forecast) == len(blind)
    later = visits(tickets).filter((F.to_date("opened_at") > F.lit(as_of)) & (F.to_date("opened_at") <= F.lit(as_of + dt.timedelta(30))))
    came = forecast.index.isin([r[0] for r in later.select("contact_id").distinct().collect()]).astype(float)
    assert ((forecast - came) ** 2).mean() <= 0.9 * ((came.mean() - came) ** 2).mean()


@pytest.mark.parametrize("days_ago, expected", [([], []), ([3], [0.5]), ([3, 20], [0.5]), ([3, 40], [2 / 3])])
def test_return_forecast_with_little_history(spark, scratch, days_ago, expected):
    rows = [(1, 7, T0 - dt.timedelta(days=d)) for d in days_ago]
    few = spark.createDataFrame(rows, "ticket_id long, contact_id long, opened_at timestamp")
    got = [r["return_probability"] for r in predict_return_visits(few, T0.date(), f"{scratch}/few").collect()]
    assert got == pytest.approx(expected)


def test_attempts_are_matched_to_the_outbox(spark):
    tries = [("k1", True), ("k1", True), ("k1", False), ("k2", True), ("k2", False), ("lost", False), ("lost", True), ("k3", False)]
    rows = [(9 - i, key, "cmp", "A", "s", None, "ses", T0, ok, None, None) for i, (key, ok) in enumerate(tries)]
    outbox = spark.createDataFrame([("k1",), ("k2",), ("k3",), ("k4",), ("k1",)], "message_key string")
    got = {tuple(map(str, r)) for r in receipt_reconciliation(spark.createDataFrame(rows, SEND_ATTEMPTS), outbox).collect()}
    assert got == {("k1", "sent_repeatedly", "3", "2", "[7, 8, 9]"), ("lost", "no_message", "2", "1", "[3, 4]")}


class Writer:
    """Notes each call in a folder; is busy for customer 3 and stops the run at customer 4 while told to."""

    def __init__(self, folder: str):
        self.folder = folder

    def complete(self, request: dict) -> str:
        customer = request["customer_id"]
        with open(f"{self.folder}/calls", "a") as calls:
            calls.write(f"{customer}\n")
        if os.path.exists(f"{self.folder}/stop") and customer == 4:
            raise KeyboardInterrupt
        if customer == 3:
            raise RuntimeError("busy")
        return json.dumps({"subject": f"For {customer}", "body": "Come by", "discount": 15})


def test_drafting_goes_on_where_it_stopped(spark, scratch):
    names = "customer_id long, name string, email string, favorite_dish string, days_since_visit int, visit_count int, segment string"
    customers = spark.createDataFrame([(i, f"Guest {i}", "g@example.com", "Soup", 9, 2, "loyal") for i in range(1, 8)], names)
    recorded = spark.createDataFrame(
        [(1, "cmp", 1, "s", T0, '{"subject":"Old","body":"Reply"}', None, 5), (2, "cmp", 2, "s", T0, "no JSON", None, 5),
         (3, "other", 5, "s", T0, '{"subject":"Other","body":"Campaign"}', None, 5)], COMPLETIONS)
    store = f"{scratch}/store"

    def run(n: int) -> dict:
        drafted = resume_drafting(
            spark, customers, recorded, "cmp", store, f"{scratch}/run{n}", lambda: Writer(scratch), concurrency=1, calls_per_part=1
        )
        drafted.write.parquet(f"{scratch}/drafted{n}")
        return {r["customer_id"]: (r["called"], r["subject"], r["origin"]) for r in spark.read.parquet(f"{scratch}/drafted{n}").collect()}

    def calls() -> list[int]:
        with open(f"{scratch}/calls") as made:
            return [int(line) for line in made]

    open(f"{scratch}/stop", "w").close()
    with pytest.raises(Exception):
        run(1)
    before = set(calls()) - {4}
    kept = {r["contact_id"] for r in spark.read.parquet(store).collect()} if os.path.exists(store) else set()
    assert kept <= before
    os.remove(f"{scratch}/stop")
    first = len(calls())
    got = run(2)
    assert sorted(calls()[first:]) == sorted(({2, 3, 4, 5, 6, 7} - kept) | {3})
    assert got[1] == (False, "Old", "model") and got[3][1:] == ("We miss you, Guest!", "fallback")
    assert {i: got[i][1] for i in (2, 4, 5, 6, 7)} == {i: f"For {i}" for i in (2, 4, 5, 6, 7)}
    first = len(calls())
    again = run(3)
    assert calls()[first:] == [3]
    assert {i: r[1:] for i, r in again.items()} == {i: r[1:] for i, r in got.items()}
