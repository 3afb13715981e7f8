"""Stream sources, idempotent batch sinks and run helpers."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bistroflow.functions.timeutil import utc_date
from bistroflow.sources.tables import read_or_empty

STREAM, BATCH, WRITTEN, DAY = "stream_id", "batch_id", "written_at_micros", "day"
#: Columns that :func:`write_batch` adds.
LOG = f"{WRITTEN} bigint, {STREAM} string, {BATCH} bigint"
NO_DAY = dt.date(1970, 1, 1)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless chosen otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files landing in ``folder`` (matching ``glob``) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


@dataclass(frozen=True)
class Batch:
    """One micro-batch of one stream.

    A stream has its id from its checkpoint: it keeps the id over restarts, and
    a new checkpoint is a new stream whose batches count from 0 again.
    """

    stream_id: str
    number: int

    def wrote(self) -> F.Column:
        """Whether a row of a table log comes from this batch."""
        return (F.col(STREAM) == self.stream_id) & (F.col(BATCH) == self.number)


def unseen(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str], at: str, batch: Batch) -> DataFrame:
    """The rows whose ``key`` isn't stored at ``path`` yet, each key once, with their ``day``.

    The table at ``path`` is partitioned by ``day``, the UTC date of column
    ``at``.  A replayed record has the same time as the first one, so only the
    days of these rows are read.  Nothing is remembered beyond the table itself,
    and a record is taken however late it arrives.  What the same batch stored
    before it was interrupted counts as not stored: it will be written again.
    """
    dated = rows.withColumn(DAY, F.coalesce(utc_date(F.col(at)), F.lit(NO_DAY)))
    days = [r[0] for r in dated.select(DAY).distinct().collect()]
    key_schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in key)
    stored = read_table_log(spark, path, f"{key_schema}, {DAY} date")
    earlier = stored.filter(F.col(DAY).isin(days) & ~batch.wrote()).select(*key)
    return dated.dropDuplicates(list(key)).join(earlier, list(key), "left_anti")


def write_batch(df: DataFrame, path: str, batch: Batch, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows into partitions of its own.

    Dynamic partition overwrite makes the write idempotent: running the
    same batch again replaces exactly what it wrote the first time, and no
    other stream's rows.
    """
    (
        df.withColumn(WRITTEN, F.lit(time.time_ns() // 1000))
        .withColumn(STREAM, F.lit(batch.stream_id))
        .withColumn(BATCH, F.lit(batch.number).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, STREAM, BATCH)
        .parquet(path)
    )


def read_table_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written by :func:`write_batch`, with the columns of ``schema`` and of :data:`LOG`."""
    return read_or_empty(spark, path, f"{schema}, {LOG}")


def latest_per_key(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row per key that was written last (for upserted tables)."""
    own = [WRITTEN, STREAM, BATCH]
    others = [c for c in log.columns if c not in (*key, *own)]
    picked = log.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*own)).alias("_r"))
    return picked.select(*key, "_r.*")


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    stream_id: Future[str] = Future()
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, number: on_batch(rows, Batch(stream_id.result(), number)))
        .trigger(availableNow=True)
        .start()
    )
    stream_id.set_result(query.id)
    query.awaitTermination()
    return query
