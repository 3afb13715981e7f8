"""Snapshot upserts and history merges: order, reruns and deletions."""

from __future__ import annotations

from pyspark.sql import functions as F

from bistroflow.operators.contacts import contact_history
from bistroflow.plans.upserts import HISTORY_COLUMNS, merge_contact_history, upsert_contacts, upsert_tickets
from bistroflow.sources.tables import read_table
from tests.compare import normalized_rows
from tests.conftest import data_dir


def rows(df, columns=None):
    columns = columns or df.columns
    return normalized_rows([r.asDict() for r in df.select(*columns).collect()], columns)


def halves(df, column):
    cut = df.agg(F.expr(f"percentile_approx(unix_micros({column}), 0.5)")).first()[0]
    return df.filter(F.unix_micros(column) > cut), df.filter(F.unix_micros(column) <= cut)


def test_contact_upserts_do_not_depend_on_order_or_reruns(spark, scratch):
    contacts = read_table(spark, data_dir("odd"), "contacts")
    once = upsert_contacts(spark, contacts, f"{scratch}/once")
    late, early = halves(contacts, "updated_at")
    # Newer rows first, then older ones: a lower version never overwrites a higher one.
    upsert_contacts(spark, late, f"{scratch}/a")
    upsert_contacts(spark, early, f"{scratch}/b", previous_path=f"{scratch}/a")
    again = upsert_contacts(spark, early, f"{scratch}/c", previous_path=f"{scratch}/b")
    assert rows(again) == rows(once)
    deleted = contacts.groupBy("contact_id").agg(F.max_by("is_deleted", "version").alias("d")).filter("d")
    assert again.join(deleted, "contact_id").count() == 0


def test_ticket_upserts_do_not_depend_on_order(spark, scratch):
    tickets = read_table(spark, data_dir("odd"), "tickets")
    once = upsert_tickets(spark, tickets, f"{scratch}/once")
    late, early = halves(tickets, "ingested_at")
    upsert_tickets(spark, late, f"{scratch}/a")
    merged = upsert_tickets(spark, early, f"{scratch}/b", previous_path=f"{scratch}/a")
    assert rows(merged) == rows(once)


def test_history_merge_equals_full_history(spark, scratch):
    contacts = read_table(spark, data_dir("odd"), "contacts")
    late, early = halves(contacts, "updated_at")
    merge_contact_history(None, early).write.parquet(f"{scratch}/h1")
    merged = merge_contact_history(spark.read.parquet(f"{scratch}/h1"), late)
    merge_contact_history(merged, late).write.parquet(f"{scratch}/h2")
    rerun = spark.read.parquet(f"{scratch}/h2")
    assert rows(rerun, HISTORY_COLUMNS) == rows(contact_history(contacts), HISTORY_COLUMNS)
