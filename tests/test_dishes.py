"""Dish reports over a few made-up orders, and how their work is dealt out."""

from __future__ import annotations

import datetime as dt

import pytest

from bistroflow.operators.dishes import dish_popularity
from bistroflow.operators.perks import perk_offers
from bistroflow.operators.visits import completed_tickets
from bistroflow.sources.schemas import TABLES

DAY = dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def orders(spark):
    """Diner 1 has two visits, one of them canceled later, diner 2 has one, and two walk-ins have one each."""
    tickets = [(10, 1, 1), (11, 1, 1), (12, 1, 2), (13, 1, None), (14, 1, None), (11, 2, 1)]
    lines = [(10, 1, 5, 2), (10, 1, 5, 2), (10, 2, 6, 1), (11, 1, 5, 9), (12, 1, 5, 1), (12, 2, 7, 4), (13, 1, 5, 1), (14, 1, 5, 1), (14, 2, 5, 0)]
    rows = {
        "tickets": [(t, v, c, "x", "pos", "CANCELED" if v == 2 else "COMPLETED", DAY, DAY, 100, DAY) for t, v, c in tickets],
        "ticket_lines": [(t, n, d, "item", q, 100, None, None) for t, n, d, q in lines],
        "dishes": [(d, name, "mains", 100, True, DAY.date()) for d, name in ((5, "soup"), (6, "soup"), (7, "pie"))],
    }
    return {name: spark.createDataFrame(r, TABLES[name]) for name, r in rows.items()}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_popularity_counts_visits_and_diners_without_copies_of_lines(orders):
    found = dish_popularity(completed_tickets(orders["tickets"]), orders["ticket_lines"], orders["dishes"])
    assert sorted(map(tuple, found.collect())) == [("pie", 1, 4, 1), ("soup", 4, 6, 2)]
    assert "Expand" not in plan(found)


def test_perks_deal_lines_to_more_tasks_than_usual(spark, orders):
    contacts = spark.createDataFrame([(c, 1, DAY, "A", "A", "B", None, None, "x", False) for c in (1, 2, 3)], TABLES["contacts"])
    found = perk_offers(contacts, *orders.values(), "2025-12-15")
    assert sorted(map(tuple, found.collect())) == [(1, "group_treat", "soup", 1), (2, "group_treat", "pie", 1), (3, "none", None, 0)]
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(found)
