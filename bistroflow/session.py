"""Session settings and the shared folder where jobs keep their tables.

Jobs that must write (outboxes, receipts, reject tables, stream checkpoints)
write under the folder named by ``spark.checkpoint.dir``; on a cluster this
is a shared file system or object store.  In local mode, when the setting is
absent, a fresh temporary folder is used and recorded as the checkpoint
folder of the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from bistroflow.functions.jsontext import enable_duplicate_keys


def build_session(
    master: str = "local[*]",
    app_name: str = "bistroflow",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.speculation", "false")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the per-session settings the JSON typing relies on."""
    enable_duplicate_keys(spark)
    return spark


def use_small_text_batches(spark: SparkSession, rows: int = 512) -> None:
    """Read and hand over whole texts in batches of few rows, so that long ones take little memory."""
    for key in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"):
        spark.conf.set(key, str(rows))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for the tables and checkpoints that jobs write."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="bistroflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this run, under :func:`work_dir`."""
    return f"{work_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def ship_code_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    Operators that run Python on executors (batch inference, transports)
    then work even where the package is not installed on the workers.
    """
    import bistroflow
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(bistroflow)
