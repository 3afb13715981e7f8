"""Rule pricing: a base discount per segment and an uplift for lapsed customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base discount in percent per segment; matching is exact and case-sensitive.
SEGMENT_DISCOUNTS: dict[str, int] = {"re-engagement": 25, "loyal": 20, "new_customer": 30}
OTHER_SEGMENT_DISCOUNT = 20
# Customers away for more than LAPSE_DAYS get UPLIFT points more, capped at CAP.
LAPSE_DAYS = 60
UPLIFT = 5
CAP = 30


def base_discount(segment: Column, policy: Mapping[str, int] | None = None, otherwise: int = OTHER_SEGMENT_DISCOUNT) -> Column:
    policy = SEGMENT_DISCOUNTS if policy is None else policy
    expr = None
    for seg, pct in policy.items():
        expr = (F.when(segment == seg, F.lit(pct)) if expr is None else expr.when(segment == seg, F.lit(pct)))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))


def uplifted(discount: Column, days: Column, lapse_days: int = LAPSE_DAYS, uplift: int = UPLIFT, cap: int = CAP) -> Column:
    return F.when(days > lapse_days, F.least(discount + F.lit(uplift), F.lit(cap))).otherwise(discount)


def lookup_discount(profiles: DataFrame, policy: Mapping[str, int] | None = None, otherwise: int = OTHER_SEGMENT_DISCOUNT) -> DataFrame:
    """Add ``base_discount`` from the segment (run after the defaults are filled)."""
    return profiles.withColumn("base_discount", base_discount(F.col("segment"), policy, otherwise))


def apply_lapse_uplift(profiles: DataFrame, lapse_days: int = LAPSE_DAYS, uplift: int = UPLIFT, cap: int = CAP) -> DataFrame:
    """Add ``discount``: the base discount, raised for long-absent customers."""
    return profiles.withColumn(
        "discount", uplifted(F.col("base_discount"), F.col("days_since_visit"), lapse_days, uplift, cap)
    )
