"""Segments and campaign profiles from point-of-sale data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistroflow.operators.contacts import current_contacts
from bistroflow.operators.dishes import favorite_dish
from bistroflow.operators.visits import visit_stats, visits

LAPSED_AFTER = 30
PROFILE_OUTPUT = ["customer_id", "name", "email", "favorite_dish", "days_since_visit", "visit_count", "segment"]


def segment_of(visit_count: Column, days_since_visit: Column, lapsed_after: int = LAPSED_AFTER) -> Column:
    """new_customer for at most one visit, re-engagement when lapsed, else loyal."""
    return (
        F.when(F.coalesce(visit_count, F.lit(0)) <= 1, F.lit("new_customer"))
        .when(days_since_visit > lapsed_after, F.lit("re-engagement"))
        .otherwise(F.lit("loyal"))
    )


def assign_segments(contacts: DataFrame, tickets: DataFrame, as_of: dt.date | str, lapsed_after: int = LAPSED_AFTER) -> DataFrame:
    """``contact_id, visit_count, days_since_visit, segment`` per current contact."""
    people = current_contacts(contacts, as_of, ["contact_id"]).select("contact_id")
    stats = visit_stats(visits(tickets, as_of), as_of)
    joined = people.join(stats, "contact_id", "left")
    return joined.select(
        "contact_id",
        F.coalesce(F.col("visit_count"), F.lit(0)).cast("int").alias("visit_count"),
        F.col("days_since_visit").cast("int").alias("days_since_visit"),
        segment_of(F.col("visit_count"), F.col("days_since_visit"), lapsed_after).alias("segment"),
    )


def build_profiles(
    contacts: DataFrame,
    tickets: DataFrame,
    lines: DataFrame,
    dishes: DataFrame,
    as_of: dt.date | str,
    lapsed_after: int = LAPSED_AFTER,
) -> DataFrame:
    """The campaign profile of every current contact as of a date.

    All three inputs are keyed by ``contact_id`` after their aggregations, so
    the two left joins line up on the same hash partitioning.
    """
    people = current_contacts(contacts, as_of, ["display_name", "email"]).select("contact_id", "display_name", "email")
    visit_rows = visits(tickets, as_of)
    stats = visit_stats(visit_rows, as_of)
    favorites = favorite_dish(visit_rows, lines, dishes)
    joined = people.join(stats, "contact_id", "left").join(favorites, "contact_id", "left")
    return joined.select(
        F.col("contact_id").alias("customer_id"),
        F.col("display_name").alias("name"),
        "email",
        "favorite_dish",
        F.col("days_since_visit").cast("int").alias("days_since_visit"),
        F.coalesce(F.col("visit_count"), F.lit(0)).cast("int").alias("visit_count"),
        segment_of(F.col("visit_count"), F.col("days_since_visit"), lapsed_after).alias("segment"),
    )


def segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts of contacts per (from_segment, to_segment); 'absent' where missing."""
    joined = before.select("contact_id", F.col("segment").alias("from_segment")).join(
        after.select("contact_id", F.col("segment").alias("to_segment")), "contact_id", "full"
    )
    return (
        joined.select(
            F.coalesce("from_segment", F.lit("absent")).alias("from_segment"),
            F.coalesce("to_segment", F.lit("absent")).alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("contacts"))
    )


def recency_quantiles(segments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per segment: visiting contacts and the 50/90/99th percentile of recency."""
    seen = segments.filter(F.col("days_since_visit").isNotNull())
    q = F.percentile_approx("days_since_visit", [0.5, 0.9, 0.99], accuracy)
    return (
        seen.groupBy("segment")
        .agg(F.count("*").alias("contacts"), q.alias("_q"))
        .select(
            "segment",
            "contacts",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )
