"""Visit statistics maintained from the ticket stream.

A later version of a ticket replaces the earlier one, so a ticket that is
canceled stops counting: counts must be able to go down, which a streaming
aggregation cannot do.  Each micro-batch therefore appends its ticket
versions to a log and recomputes the statistics of the contacts it touched
(the old and new owners of every ticket in the batch) from that log,
upserting them into the statistics table keyed by ``contact_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bistroflow.operators.versions import latest_version
from bistroflow.streaming.io import Batch, latest_per_key, read_table_log, run_until_caught_up, write_batch

VERSION_SCHEMA = "ticket_id bigint, version bigint, contact_id bigint, state string, opened_at timestamp"
STATS_SCHEMA = "contact_id bigint, visit_count int, last_visit_at timestamp"


def contact_visit_stats(versions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Visit count and latest visit of the given contacts from all ticket versions.

    ``contacts`` lists the contact ids to recompute; contacts left without a
    visit get ``visit_count`` 0, which removes them from the current table.
    """
    touched = versions.join(contacts, "contact_id", "left_semi").select("ticket_id").distinct()
    current = latest_version(versions.join(touched, "ticket_id", "left_semi"), "ticket_id")
    visits = current.filter((F.col("state") == "COMPLETED") & F.col("contact_id").isNotNull())
    stats = visits.groupBy("contact_id").agg(
        F.count("*").cast("int").alias("visit_count"), F.max("opened_at").alias("last_visit_at")
    )
    return contacts.join(stats, "contact_id", "left").select(
        "contact_id",
        F.coalesce(F.col("visit_count"), F.lit(0)).cast("int").alias("visit_count"),
        "last_visit_at",
    )


def stream_visit_stats(spark: SparkSession, tickets: DataFrame, out_dir: str, checkpoint: str, run=run_until_caught_up) -> StreamingQuery:
    """Upsert per-contact visit statistics as ticket versions arrive."""
    unique = tickets.select("ticket_id", "version", "contact_id", "state", "opened_at").dropDuplicates(["ticket_id", "version"])
    log_path, stats_path = f"{out_dir}/ticket_versions", f"{out_dir}/visit_stats"

    def on_batch(rows: DataFrame, batch: Batch) -> None:
        rows = rows.persist()
        try:
            write_batch(rows, log_path, batch)
            log = read_table_log(spark, log_path, VERSION_SCHEMA)
            batch_tickets = rows.select("ticket_id").distinct()
            owners = log.join(batch_tickets, "ticket_id", "left_semi").filter(F.col("contact_id").isNotNull())
            affected = owners.select("contact_id").distinct()
            write_batch(contact_visit_stats(log, affected), stats_path, batch)
        finally:
            rows.unpersist()

    return run(unique, checkpoint, on_batch)


def current_visit_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics table: latest row per contact, contacts with visits only."""
    log = read_table_log(spark, f"{out_dir}/visit_stats", STATS_SCHEMA)
    return latest_per_key(log, ["contact_id"]).filter(F.col("visit_count") > 0)
