"""Tickets and visits: current ticket versions, visit statistics, ingest lag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.timeutil import MICROS_PER_HOUR, as_date, end_of_utc_day, utc_date
from bistroflow.operators.versions import latest_version

TICKET_COLUMNS = [
    "ticket_id",
    "version",
    "contact_id",
    "location_code",
    "source",
    "state",
    "opened_at",
    "closed_at",
    "total_cents",
    "ingested_at",
]


def current_tickets(tickets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each ticket at its highest version (copies and late rows merge alike)."""
    cols = TICKET_COLUMNS if columns is None else columns
    return latest_version(tickets.select(*cols), "ticket_id")


def completed_tickets(tickets: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Tickets whose current version is COMPLETED: ``ticket_id, contact_id, opened_at``
    plus any ``extra`` ticket columns.

    Walk-ins (NULL contact) are kept; the result is hash-partitioned by
    ``ticket_id`` so joins on that key reuse the partitioning.
    """
    rows = tickets.select("ticket_id", "version", "contact_id", "state", "opened_at", *extra).filter(
        F.col("ticket_id").isNotNull()
    )
    current = latest_version(rows, "ticket_id")
    return current.filter(F.col("state") == "COMPLETED").select("ticket_id", "contact_id", "opened_at", *extra)


def visits(tickets: DataFrame, as_of: dt.date | str | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """A contact's visits: completed tickets with a contact, opened by ``as_of``."""
    done = completed_tickets(tickets, extra).filter(F.col("contact_id").isNotNull())
    if as_of is not None:
        done = done.filter(F.col("opened_at") < F.lit(end_of_utc_day(as_of)))
    return done


def visit_stats(visit_rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``contact_id, visit_count, last_visit, days_since_visit`` per visiting contact."""
    return (
        visit_rows.groupBy("contact_id")
        .agg(F.count("*").cast("int").alias("visit_count"), F.max(utc_date(F.col("opened_at"))).alias("last_visit"))
        .withColumn("days_since_visit", F.datediff(F.lit(as_date(as_of)), F.col("last_visit")))
    )


def ticket_ingest_lag(tickets: DataFrame, late_after_hours: float = 24) -> DataFrame:
    """Per UTC closing day and location: ticket rows, late rows, largest lag in hours."""
    rows = (
        tickets.select("ticket_id", "version", "location_code", "closed_at", "ingested_at")
        .filter(F.col("closed_at").isNotNull())
        .dropDuplicates(["ticket_id", "version"])
    )
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("closed_at")
    return (
        rows.withColumn("_lag", lag_micros)
        .groupBy(utc_date(F.col("closed_at")).alias("day"), "location_code")
        .agg(
            F.count("*").alias("ticket_rows"),
            F.count_if(F.col("_lag") > F.lit(late_after_hours * MICROS_PER_HOUR)).alias("late"),
            (F.max("_lag") / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"),
        )
    )
