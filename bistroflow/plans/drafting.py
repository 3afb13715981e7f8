"""Drafting a campaign's messages with a model, so that a stopped run can go on.

Replies are stored in parts while the run goes on.  A run first looks up what is
stored and calls the model only for customers without a usable reply.  If it
stops, the replies of at most one part are lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.operators.completions import Generator, build_prompts, generate_completions, latest_replies
from bistroflow.plans.model_campaign import draft_messages
from bistroflow.sources.schemas import COMPLETIONS
from bistroflow.sources.tables import read_or_empty

CALLS_PER_PART = 20_000


def known_replies(recorded: DataFrame, new: DataFrame) -> DataFrame:
    """The replies that count: a customer's ``new`` ones, else those ``recorded`` before.

    New replies exist only because the recorded ones were of no use.
    """
    earlier = recorded.join(new.select("campaign_id", "contact_id").distinct(), ["campaign_id", "contact_id"], "left_anti")
    return new.unionByName(earlier.select(*new.columns))


def resume_drafting(
    spark: SparkSession,
    customers: DataFrame,
    recorded: DataFrame,
    campaign_id: str,
    store_path: str,
    work_path: str,
    model: Callable[[], Generator],
    concurrency: int = 8,
    calls_per_part: int = CALLS_PER_PART,
) -> DataFrame:
    """A message for each of ``customers``; the model is called for those without a usable reply.

    ``recorded`` are replies from elsewhere, in the columns of table
    ``completions``.  New replies and errors are appended to the same columns at
    ``store_path``, which outlives the run; ``work_path`` is a fresh folder.
    Returns the drafted messages with ``called``: whether this run called the model.
    """
    recorded = recorded.filter(F.col("campaign_id") == campaign_id)

    def stored() -> DataFrame:
        return read_or_empty(spark, store_path, COMPLETIONS).filter(F.col("campaign_id") == campaign_id)

    usable = latest_replies(known_replies(recorded, stored())).filter("usable").select(F.col("contact_id").alias("customer_id"))
    owed = build_prompts(customers.join(usable, "customer_id", "left_anti"))
    parts = customers.count() // calls_per_part + 1
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).alias("part")
    owed.select("*", part).write.partitionBy("part").parquet(f"{work_path}/owed")
    owed = read_or_empty(
        spark, f"{work_path}/owed", "customer_id bigint, session_id string, profile_json string, prompt string, part int"
    )
    for (number,) in owed.select("part").distinct().orderBy("part").collect():
        replies = generate_completions(owed.filter(F.col("part") == number), model, concurrency)
        replies.select(
            F.lit(None).cast("bigint").alias("attempt_id"), F.lit(campaign_id).alias("campaign_id"),
            F.col("customer_id").alias("contact_id"), "session_id", F.current_timestamp().alias("requested_at"),
            "completion", "error", F.lit(None).cast("int").alias("latency_ms"),
        ).write.mode("append").parquet(store_path)

    called = owed.select("customer_id", F.lit(True).alias("called"))
    drafted = draft_messages(customers, known_replies(recorded, stored()), campaign_id)
    return drafted.join(called, "customer_id", "left").withColumn("called", F.coalesce("called", F.lit(False)))
