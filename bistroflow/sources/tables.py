"""Read the campaign tables from a folder of Parquet datasets.

A table ``name`` is the Parquet file or folder ``<data_dir>/<name>.parquet``.
Column pruning and filter pushdown are left to Catalyst: callers select and
filter after reading and the scan only reads what the plan needs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet dataset at ``path``, or an empty frame when none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_split(df: DataFrame, path: str, accepted: str = "accepted") -> None:
    """Write rows once, split into ``outcome=accepted`` and ``outcome=rejected``.

    One pass over the input feeds both the result table and its quarantine.
    The columns are kept apart, as an empty table has no file to tell them.
    """
    outcome = F.when(F.col(accepted), F.lit("accepted")).otherwise(F.lit("rejected"))
    split = df.withColumn("outcome", outcome).drop(accepted)
    split.write.partitionBy("outcome").parquet(path)
    split.drop("outcome").limit(0).write.parquet(f"{path}/_columns")


def read_split(spark: SparkSession, path: str, outcome: str, schema: StructType | str | None = None) -> DataFrame:
    """One side of :func:`write_split`; empty when no row had that outcome."""
    part = f"{path}/outcome={outcome}"
    if schema is None:
        try:
            return spark.read.parquet(part)
        except AnalysisException:
            schema = spark.read.parquet(f"{path}/_columns").schema
    return read_or_empty(spark, part, schema)
