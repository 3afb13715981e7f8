"""Dishes ordered on visits: favourites, popularity, reach and heavy hitters.

Lines are tied to dishes by ``dish_id`` only (custom lines have none) and
grouped by the menu's ``dish_name``, because several ids share a name.
Lines are repartitioned by ``ticket_id`` once; the de-duplication and the
join with the ticket-keyed visits then reuse that partitioning instead of
shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bistroflow.operators.ranking import top_k_per_group


def menu(dishes: DataFrame) -> DataFrame:
    """``dish_id, dish_name`` of the menu."""
    return dishes.select("dish_id", "dish_name")


def dealt_by_ticket(lines: DataFrame) -> DataFrame:
    """Lines dealt out by ticket to four times the usual number of tasks.

    Lines are the largest table, and a task keeps its share in memory several
    times over: to drop repeats, to sort for the join, and to count.
    """
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(4 * usual, "ticket_id")


def ordered_lines(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Distinct ordered lines of menu dishes: ``ticket_id, line_no, quantity, dish_name``."""
    kept = (
        lines.select("ticket_id", "line_no", "dish_id", "quantity")
        .filter((F.col("quantity") > 0) & F.col("dish_id").isNotNull())
        .transform(dealt_by_ticket)
        .dropDuplicates(["ticket_id", "line_no"])
    )
    return kept.join(menu(dishes), "dish_id").select("ticket_id", "line_no", "quantity", "dish_name")


def ticket_dishes(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Distinct ``(ticket_id, dish_name)``: the dishes a ticket contains."""
    kept = (
        lines.select("ticket_id", "dish_id", "quantity")
        .filter((F.col("quantity") > 0) & F.col("dish_id").isNotNull())
        .transform(dealt_by_ticket)
    )
    return kept.join(menu(dishes), "dish_id").select("ticket_id", "dish_name").dropDuplicates()


def visit_dishes(visit_rows: DataFrame, lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """``contact_id, ticket_id, dish_name`` for each dish on each visit."""
    return visit_rows.select("ticket_id", "contact_id").join(ticket_dishes(lines, dishes), "ticket_id")


def favorite_dish(visit_rows: DataFrame, lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Each contact's dish on the most visits; ties go to the lowest name."""
    per_dish = visit_dishes(visit_rows, lines, dishes).groupBy("contact_id", "dish_name").agg(
        F.count("*").alias("n")
    )
    best = per_dish.groupBy("contact_id").agg(
        F.min_by(F.struct("dish_name", "n"), F.struct(-F.col("n"), F.col("dish_name"))).alias("_best")
    )
    return best.select("contact_id", F.col("_best.dish_name").alias("favorite_dish"), F.col("_best.n").alias("dish_visits"))


def dish_popularity(completed: DataFrame, lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Per dish name: completed visits, units and distinct diners.

    Lines are summed up by visit, then by diner, so that no distinct count has
    to hold every line again.  Walk-ins together form one diner, who isn't counted.
    """
    per_visit = ordered_lines(lines, dishes).groupBy("ticket_id", "dish_name").agg(F.sum("quantity").alias("units"))
    per_diner = per_visit.join(completed.select("ticket_id", "contact_id"), "ticket_id").groupBy("dish_name", "contact_id").agg(
        F.count("*").alias("visits"), F.sum("units").alias("units")
    )
    return per_diner.groupBy("dish_name").agg(
        F.sum("visits").alias("visits"), F.sum("units").alias("units"), F.count("contact_id").alias("diners")
    )


def approx_dish_reach(visit_rows: DataFrame, lines: DataFrame, dishes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per dish name: exact line count and HyperLogLog++ estimate of diners."""
    joined = ordered_lines(lines, dishes).join(visit_rows.select("ticket_id", "contact_id"), "ticket_id")
    return joined.groupBy("dish_name").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("contact_id", rsd).cast("double").alias("diners"),
    )


def frequent_dishes(lines: DataFrame, dishes: DataFrame, share: float = 0.01) -> DataFrame:
    """Dish names holding at least ``share`` of all distinct ordered lines.

    Counts are exact (one hash aggregate with a map-side combine); the total
    is taken over the small per-dish result.
    """
    counts = ordered_lines(lines, dishes).groupBy("dish_name").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .filter(F.col("n") >= F.lit(share) * F.col("_total"))
        .select("dish_name", F.col("n").cast("double").alias("est_lines"), (F.col("n") / F.col("_total")).alias("share"))
    )


def top_dishes_per_segment(segments: DataFrame, visit_rows: DataFrame, lines: DataFrame, dishes: DataFrame, k: int = 5) -> DataFrame:
    """Per segment, the ``k`` dish names on most of its members' visits."""
    members = visit_rows.select("ticket_id", "contact_id").join(segments.select("contact_id", "segment"), "contact_id")
    counts = (
        members.join(ticket_dishes(lines, dishes), "ticket_id")
        .groupBy("segment", "dish_name")
        .agg(F.count("*").alias("visits"))
    )
    ranked = top_k_per_group(counts, ["segment"], [F.desc("visits"), F.asc("dish_name")], k, shard_by=["dish_name"])
    return ranked.select("segment", "rank", "dish_name", "visits")


def dish_pair_counts(completed: DataFrame, lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """``dish_a, dish_b, visits``: how many visits have both names.

    Rows with a NULL ``dish_a`` count the visits with ``dish_b``, or all with
    any dish where both are NULL.  A visit's names are at most the menu's.
    """
    names = F.array_sort(F.collect_set("dish_name"))
    baskets = (
        ticket_dishes(lines, dishes).join(completed.select("ticket_id"), "ticket_id").groupBy("ticket_id")
        .agg(F.concat(F.array(F.lit(None).cast("string")), names).alias("names"))
    )
    first = baskets.select("names", F.posexplode("names").alias("at", "dish_a"))
    both = first.select("dish_a", F.explode(F.slice("names", F.col("at") + 1, F.size("names"))).alias("dish_b"))
    return both.groupBy("dish_a", "dish_b").agg(F.count("*").alias("visits"))


def dish_pairs(counts: DataFrame) -> DataFrame:
    """Pairs of names with ``lift``, which is above 1 where they meet more often than chance.

    ``counts`` come from :func:`dish_pair_counts`, best written and read back,
    as they are used four times.
    """
    alone = counts.filter("dish_a is null and dish_b is not null")
    total = counts.filter("dish_b is null").select(F.col("visits").cast("double").alias("total"))
    own = {c: alone.select(F.col("dish_b").alias(c), F.col("visits").cast("double").alias(f"n_{c}")) for c in ("dish_a", "dish_b")}
    pairs = counts.filter("dish_a < dish_b").join(own["dish_a"], "dish_a").join(own["dish_b"], "dish_b")
    lift = F.col("visits") * total.scalar() / (F.col("n_dish_a") * F.col("n_dish_b"))
    return pairs.select("dish_a", "dish_b", "visits", lift.alias("lift"))
