"""Exact trailing-window counts that stay balanced under any skew.

For each probe ``(key, at)`` we need the number of points of the same key
with ``at - window < t <= at``, which is ``cum(at) - cum(at - window)``
where ``cum(x)`` counts the key's points with ``t <= x``.

A running count partitioned by key would put a hot key (one sender holding
a third of all sends, or one burst minute) into one task.  Instead the
points and the probe instants are range-partitioned together by
``(key, time)``, so a hot key is split across many partitions in time
order; each partition counts its own rows, and a small table of
per-partition totals supplies how many of the key's points lie in earlier
partitions (a distributed prefix sum).  No window group is larger than one
range partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bistroflow.session import new_run_dir


def trailing_counts(
    points: DataFrame, probes: DataFrame, key: str, window_micros: int, work_path: str | None = None
) -> DataFrame:
    """Count points in ``(at - window, at]`` for every probe.

    ``points`` has ``key`` and ``t`` (timestamp); ``probes`` has ``key``,
    ``probe_id`` and ``at`` (timestamp).  Returns ``probe_id, n``.  The
    range-partitioned rows are written under ``work_path`` (a fresh folder
    under the session's work folder by default).
    """
    spark = points.sparkSession
    id_type = probes.schema["probe_id"].dataType
    pts = points.select(
        F.col(key).alias("_k"),
        F.unix_micros("t").alias("_m"),
        F.lit(0).alias("_kind"),
        F.lit(1).alias("_w"),
        F.lit(None).cast(id_type).alias("probe_id"),
        F.lit(None).cast("int").alias("_sign"),
    )
    marks = probes.select(
        F.col(key).alias("_k"),
        "probe_id",
        F.explode(
            F.array(
                F.struct(F.unix_micros("at").alias("m"), F.lit(1).alias("sign")),
                F.struct((F.unix_micros("at") - F.lit(window_micros)).alias("m"), F.lit(-1).alias("sign")),
            )
        ).alias("_mark"),
    ).select(
        "_k",
        F.col("_mark.m").alias("_m"),
        F.lit(1).alias("_kind"),
        F.lit(0).alias("_w"),
        "probe_id",
        F.col("_mark.sign").alias("_sign"),
    )
    # Points sort before probe instants at the same time, so a probe at x
    # counts every point with t <= x.
    # The partition ids are written once so both branches below see the same
    # split; range bounds come from sampling and are not guaranteed to repeat.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_path or new_run_dir(spark, "trailing_counts")
    (
        pts.unionByName(marks)
        .repartitionByRange(parts, "_k", "_m", "_kind")
        .withColumn("_p", F.spark_partition_id())
        .write.parquet(path)
    )
    ranged = spark.read.parquet(path)
    within = Window.partitionBy("_p", "_k").orderBy("_m", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_run", F.sum("_w").over(within))
    earlier = Window.partitionBy("_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_p", "_k")
        .agg(F.sum("_w").alias("_total"))
        .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        .select("_p", "_k", "_before")
    )
    cum = (
        local.filter(F.col("probe_id").isNotNull())
        .join(offsets, ["_p", "_k"])
        .select("probe_id", "_sign", (F.col("_before") + F.col("_run")).alias("_cum"))
    )
    return cum.groupBy("probe_id").agg(F.sum(F.col("_sign") * F.col("_cum")).cast("bigint").alias("n"))


def running_counts(rows: DataFrame, key: str, order: list[str], flag: str, work_path: str | None = None) -> DataFrame:
    """``rows`` with ``running``: how many rows of the same key up to and including this one have ``flag``.

    ``order`` tells the rows of a key apart, and keys aren't NULL.  Rows are split
    over tasks by key and order, as for :func:`trailing_counts`.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_path or new_run_dir(spark, "running_counts")
    rows.repartitionByRange(parts, key, *order).withColumn("_p", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    within = Window.partitionBy("_p", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_p", key).agg(F.count_if(flag).alias("_total"))
    before = totals.select("_p", key, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    counted = ranged.withColumn("_own", F.count_if(flag).over(within)).join(before, ["_p", key])
    return counted.withColumn("running", F.col("_before") + F.col("_own")).drop("_p", "_before", "_own")
