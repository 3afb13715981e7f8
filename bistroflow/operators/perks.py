"""Perks chosen from what diners really ordered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.timeutil import as_date, utc_date
from bistroflow.operators.dishes import dealt_by_ticket
from bistroflow.operators.segments import assign_segments
from bistroflow.operators.visits import visits

MAIN_DISHES = "mains"
GROUP_FROM = 3  # main dishes on one ticket that tell a group
RECENT_MONTHS = 6


def _dishes_on_tickets(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """``ticket_id, dish_name, mains``: each dish of a ticket once, with the units of it that are main dishes."""
    kept = (
        lines.select("ticket_id", "line_no", "dish_id", "quantity")
        .filter((F.col("quantity") > 0) & F.col("dish_id").isNotNull())
        .transform(dealt_by_ticket)
        .dropDuplicates(["ticket_id", "line_no"])
    )
    mains = F.when(F.col("category") == MAIN_DISHES, F.col("quantity")).otherwise(0)
    named = kept.join(dishes.select("dish_id", "dish_name", "category"), "dish_id")
    return named.groupBy("ticket_id", "dish_name").agg(F.sum(mains).alias("mains"))


def perk_offers(contacts: DataFrame, tickets: DataFrame, lines: DataFrame, dishes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``contact_id, perk, dish_name, dish_visits`` for every current contact.

    The first that applies: ``free_toppings`` for a favourite dish ordered on three
    visits, ``reminder`` for one ordered on two visits of the last six months,
    ``group_treat`` after a single visit with three main dishes, else ``none``.
    """
    ordered = visits(tickets, as_of).select("ticket_id", "contact_id", utc_date(F.col("opened_at")).alias("day"))
    per_dish = ordered.join(_dishes_on_tickets(lines, dishes), "ticket_id").groupBy("contact_id", "dish_name").agg(
        F.count("*").alias("n"), F.min("day").alias("first_day"), F.sum("mains").alias("mains")
    )
    habits = per_dish.groupBy("contact_id").agg(
        F.min_by(F.struct("dish_name", "n", "first_day"), F.struct(-F.col("n"), F.col("dish_name"))).alias("best"),
        F.sum("mains").alias("mains"),
    )
    recent = F.col("best.first_day") > F.add_months(F.lit(as_date(as_of)), -RECENT_MONTHS)
    perk = (
        F.when(F.col("best.n") >= 3, "free_toppings")
        .when((F.col("best.n") == 2) & recent, "reminder")
        .when((F.col("visit_count") == 1) & (F.col("mains") >= GROUP_FROM), "group_treat")
        .otherwise("none")
    )
    people = assign_segments(contacts, tickets, as_of).select("contact_id", "visit_count")
    return people.join(habits, "contact_id", "left").select(
        "contact_id", perk.alias("perk"), "best.dish_name", F.coalesce("best.n", F.lit(0)).cast("bigint").alias("dish_visits")
    )
