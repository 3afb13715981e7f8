"""Target lists for win-back campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.timeutil import as_date, utc_date
from bistroflow.operators.contacts import current_contacts
from bistroflow.operators.ranking import top_k_per_group
from bistroflow.operators.visits import visits

LAPSE_DAYS = 60


def lapsed_high_value_contacts(
    contacts: DataFrame, tickets: DataFrame, as_of: dt.date | str, lapse_days: int = LAPSE_DAYS, k: int = 20
) -> DataFrame:
    """Per home location, the ``k`` lapsed contacts with the highest lifetime spend.

    Spend sums ``total_cents`` over a contact's visits up to ``as_of``; a
    contact is lapsed when its latest visit is more than ``lapse_days`` days
    before ``as_of``.  Ranked by spend, ties to the lower contact id.
    """
    people = current_contacts(contacts, as_of, ["home_location"]).select("contact_id", "home_location")
    spend = (
        visits(tickets, as_of, ("total_cents",))
        .groupBy("contact_id")
        .agg(
            F.count("*").cast("int").alias("visit_count"),
            F.max(utc_date(F.col("opened_at"))).alias("_last"),
            F.sum("total_cents").cast("bigint").alias("spend_cents"),
        )
        .withColumn("days_since_visit", F.datediff(F.lit(as_date(as_of)), F.col("_last")))
        .filter(F.col("days_since_visit") > lapse_days)
    )
    candidates = people.join(spend, "contact_id")
    ranked = top_k_per_group(
        candidates, ["home_location"], [F.desc("spend_cents"), F.asc("contact_id")], k, shard_by=["contact_id"]
    )
    return ranked.select("home_location", "rank", "contact_id", "visit_count", "days_since_visit", "spend_cents")
