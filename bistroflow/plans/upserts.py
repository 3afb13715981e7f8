"""Key-based merges into snapshot tables without a table format.

A merged table is an immutable Parquet snapshot.  Merging a batch reads the
previous snapshot (if any), unions the batch and keeps the highest version
per key, then writes the next snapshot.  Deletions stay in the snapshot as
tombstones, so a lower version that arrives later can never bring a deleted
row back, and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.operators.contacts import CONTACT_COLUMNS, contact_history_rows
from bistroflow.operators.versions import latest_version
from bistroflow.operators.visits import TICKET_COLUMNS


def merge_versions(state: DataFrame | None, batch: DataFrame, key: str, order: str = "version") -> DataFrame:
    """Latest row per key over the previous state and a new batch."""
    rows = batch if state is None else state.unionByName(batch.select(*state.columns))
    return latest_version(rows, key, order)


def upsert_snapshot(
    spark: SparkSession,
    batch: DataFrame,
    key: str,
    out_path: str,
    previous_path: str | None = None,
    order: str = "version",
) -> DataFrame:
    """Merge ``batch`` into the snapshot at ``previous_path`` and write ``out_path``."""
    state = spark.read.parquet(previous_path) if previous_path else None
    merge_versions(state, batch, key, order).write.parquet(out_path)
    return spark.read.parquet(out_path)


def upsert_contacts(spark: SparkSession, batch: DataFrame, out_path: str, previous_path: str | None = None) -> DataFrame:
    """Merge contact versions; returns the live contacts of the new snapshot."""
    merged = upsert_snapshot(spark, batch.select(*CONTACT_COLUMNS), "contact_id", out_path, previous_path)
    return merged.filter(~F.col("is_deleted")).drop("is_deleted")


def upsert_tickets(spark: SparkSession, batch: DataFrame, out_path: str, previous_path: str | None = None) -> DataFrame:
    """Merge ticket versions; returns the current tickets of the new snapshot."""
    return upsert_snapshot(spark, batch.select(*TICKET_COLUMNS), "ticket_id", out_path, previous_path)


HISTORY_COLUMNS = ["contact_id", "version", "valid_from", "valid_to", "is_current", "display_name", "email", "is_deleted"]


def merge_contact_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge new contact versions into a validity-dated history.

    Only contacts with a version in ``batch`` are recomputed: their stored
    versions and the new ones are combined (a version seen again replaces
    nothing), the previous latest version gets its ``valid_to`` closed and
    ``is_current`` moves to the new highest version.  Other contacts' rows
    are kept as they are.
    """
    fresh = batch.select(
        "contact_id", "version", F.col("updated_at").alias("valid_from"), "display_name", "email", "is_deleted"
    )
    if history is None:
        return contact_history_rows(fresh)
    touched = fresh.select("contact_id").distinct()
    stored = history.join(touched, "contact_id", "left_semi").select(
        "contact_id", "version", "valid_from", "display_name", "email", "is_deleted"
    )
    kept = history.join(touched, "contact_id", "left_anti")
    return kept.unionByName(contact_history_rows(stored.unionByName(fresh)))
