"""Incremental refresh of the profile table.

Each run consumes the tickets ingested and the contact versions saved since
the previous run (lines travel with their tickets), appends them to version
logs, and recomputes the profiles of only the contacts those rows touch:
contacts with a new version, and the old and new owners of every ticket in
the run.  Recomputed profiles are upserted into the profile table (contacts
that stopped being current get a tombstone).  A progress table records how
far each input has been consumed, so a stopped sequence of runs resumes
where it left off and a repeated run rewrites its own partitions only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bistroflow.operators.segments import LAPSED_AFTER, build_profiles
from bistroflow.streaming.io import Batch, latest_per_key, read_table_log, write_batch

#: What profiles need of each input; only this is joined and kept in the version logs.
CONTACTS = "contact_id bigint, version bigint, updated_at timestamp, display_name string, email string, is_deleted boolean"
TICKETS = "ticket_id bigint, version bigint, contact_id bigint, state string, opened_at timestamp"
TICKET_LINES = "ticket_id bigint, dish_id bigint, quantity int"
PROFILE_SCHEMA = (
    "customer_id bigint, name string, email string, favorite_dish string, days_since_visit int, "
    "visit_count int, segment string, removed boolean"
)
PROGRESS_SCHEMA = "tickets_upto timestamp, contacts_upto timestamp"
PROFILE_COLUMNS = ["customer_id", "name", "email", "favorite_dish", "days_since_visit", "visit_count", "segment"]


def consumed_upto(spark: SparkSession, state_dir: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """How far tickets (by ``ingested_at``) and contacts (by ``updated_at``) were consumed."""
    progress = read_table_log(spark, f"{state_dir}/progress", PROGRESS_SCHEMA)
    row = progress.agg(F.max("tickets_upto").alias("t"), F.max("contacts_upto").alias("c")).first()
    return row["t"], row["c"]


def refresh_profiles(
    spark: SparkSession,
    state_dir: str,
    run_id: int,
    contacts: DataFrame,
    tickets: DataFrame,
    lines: DataFrame,
    dishes: DataFrame,
    until: dt.datetime,
    as_of: dt.date | str,
    lapsed_after: int = LAPSED_AFTER,
) -> None:
    """Consume rows that arrived after the recorded progress and up to ``until``."""
    run = Batch("refresh", run_id)
    t_from, c_from = consumed_upto(spark, state_dir)
    until_lit = F.lit(until)
    new_tickets = tickets.filter(F.col("ingested_at") <= until_lit)
    if t_from is not None:
        new_tickets = new_tickets.filter(F.col("ingested_at") > F.lit(t_from))
    new_contacts = contacts.filter(F.col("updated_at") <= until_lit)
    if c_from is not None:
        new_contacts = new_contacts.filter(F.col("updated_at") > F.lit(c_from))
    new_tickets, new_contacts, lines = (
        rows.select(*StructType.fromDDL(kept).names)
        for rows, kept in ((new_tickets, TICKETS), (new_contacts, CONTACTS), (lines, TICKET_LINES))
    )
    write_batch(new_tickets, f"{state_dir}/tickets", run)
    write_batch(new_contacts, f"{state_dir}/contacts", run)
    ticket_log = read_table_log(spark, f"{state_dir}/tickets", TICKETS)
    contact_log = read_table_log(spark, f"{state_dir}/contacts", CONTACTS)

    # The new rows are read back from their partitions, not filtered from the whole inputs again.
    new_ids = ticket_log.filter(run.wrote()).select("ticket_id").distinct()
    write_batch(lines.join(new_ids, "ticket_id", "left_semi"), f"{state_dir}/lines", run)
    line_log = read_table_log(spark, f"{state_dir}/lines", TICKET_LINES)

    run_tickets = ticket_log.join(new_ids, "ticket_id", "left_semi")
    touched = (
        run_tickets.select("contact_id")
        .unionByName(contact_log.filter(run.wrote()).select("contact_id"))
        .filter(F.col("contact_id").isNotNull())
        .distinct()
    )
    # The touched contacts feed three branches below; writing them once (an
    # audit of what each run refreshed) avoids recomputing the log scans.
    write_batch(touched, f"{state_dir}/touched", run)
    affected = read_table_log(spark, f"{state_dir}/touched", "contact_id bigint").filter(run.wrote()).select("contact_id")
    their_tickets = ticket_log.join(affected, "contact_id", "left_semi").select("ticket_id").distinct()
    profiles = build_profiles(
        contact_log.join(affected, "contact_id", "left_semi"),
        ticket_log.join(their_tickets, "ticket_id", "left_semi"),
        line_log.join(their_tickets, "ticket_id", "left_semi"),
        dishes,
        as_of,
        lapsed_after,
    )
    # A touched contact without a profile isn't current any more.
    refreshed = affected.join(profiles, F.col("contact_id") == F.col("customer_id"), "left").select(
        F.col("contact_id").alias("customer_id"), *PROFILE_COLUMNS[1:], F.col("customer_id").isNull().alias("removed")
    )
    write_batch(refreshed, f"{state_dir}/profiles", run)
    write_batch(
        spark.createDataFrame([(until, until)], PROGRESS_SCHEMA), f"{state_dir}/progress", run
    )


def current_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """The profile table: latest row per customer, removed customers left out."""
    log = read_table_log(spark, f"{state_dir}/profiles", PROFILE_SCHEMA)
    return latest_per_key(log, ["customer_id"]).filter(~F.col("removed")).select(*PROFILE_COLUMNS)
