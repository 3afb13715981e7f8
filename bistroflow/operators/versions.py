"""Latest-version selection for versioned point-of-sale rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str] = "version") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value(s).

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a key
    with a great many versions is combined before the shuffle instead of
    being sorted whole in one task.  Rows that tie on the order are exact
    copies in this data, so any of them will do.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c not in keys]
    ordering = F.col(orders[0]) if len(orders) == 1 else F.struct(*orders)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), ordering).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]).select(*df.columns)
