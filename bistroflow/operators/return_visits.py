"""The chance that a diner comes back within 30 days, learned from earlier dates.

The model looks at past cut-off dates, 30 days apart: what was known of each
diner then, and whether the diner came back in the 30 days after.  Nothing after
the date of the forecast is ever read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.timeutil import as_date, utc_date

DAYS = 30
CUT_OFFS = 12
FEATURES = ["often", "since_last", "since_first", "pace", "overdue", "last_1", "last_3", "last_6", "last_12"]


def visit_examples(visit_rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``contact_id, cut_off, returned`` and the features of each diner at each cut-off date.

    Cut-off 0 is ``as_of``, and cut-off k lies k times 30 days before it.
    ``returned`` is 1 or 0, and means nothing for cut-off 0.  Visits are summed up
    by diner and period of 30 days first, so a diner who comes every day is no
    more work than others.
    """
    age = F.datediff(F.lit(as_date(as_of)), utc_date(F.col("opened_at")))
    periods = (
        visit_rows.select("contact_id", age.alias("age"))
        .filter("age >= 0")
        .groupBy("contact_id", F.floor(F.col("age") / DAYS).alias("period"))
        .agg(F.count("*").alias("n"), F.min("age").alias("latest"), F.max("age").alias("earliest"))
    )
    # A period is history for the cut-offs since its end, and the outcome of the one right before it.
    cut_off = F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("period") + 1, F.lit(CUT_OFFS).cast("long"))))
    seen = periods.withColumn("cut_off", cut_off)
    known = F.col("period") >= F.col("cut_off")

    def visits_in(periods_back: int | None) -> F.Column:
        recent = known if periods_back is None else known & (F.col("period") < F.col("cut_off") + periods_back)
        return F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0))

    summed = seen.groupBy("contact_id", "cut_off").agg(
        visits_in(None).alias("n"),
        (F.min(F.when(known, F.col("latest"))) - DAYS * F.first("cut_off")).alias("last"),
        (F.max(F.when(known, F.col("earliest"))) - DAYS * F.first("cut_off")).alias("first"),
        F.max(F.when(~known, 1.0).otherwise(0.0)).alias("returned"),
        *[F.log1p(visits_in(k)).alias(f"last_{k}") for k in (1, 3, 6, 12)],
    )
    return summed.filter("n > 0").select(
        "contact_id", "cut_off", "returned",
        F.log1p("n").alias("often"),
        F.log1p("last").alias("since_last"),
        F.log1p("first").alias("since_first"),
        (F.col("n") * DAYS / (F.col("first") + DAYS)).alias("pace"),
        (F.col("last") / (F.col("first") / F.col("n") + DAYS / 2)).alias("overdue"),
        "last_1", "last_3", "last_6", "last_12",
    )


def predict_return_visits(visit_rows: DataFrame, as_of: dt.date | str, work_path: str) -> DataFrame:
    """``contact_id, return_probability`` for every diner with a visit up to ``as_of``.

    If earlier dates show no return, or nothing but returns, or there are none,
    all diners get the same chance from those counts.  ``work_path`` is a fresh
    folder for what the model learns from.
    """
    spark = visit_rows.sparkSession
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(visit_examples(visit_rows, as_of))
    assembled.select("contact_id", "cut_off", "returned", "features").write.parquet(f"{work_path}/examples")
    examples = spark.read.parquet(f"{work_path}/examples")
    now, past = examples.filter("cut_off = 0"), examples.filter("cut_off > 0")
    total, returned = past.agg(F.count("*"), F.coalesce(F.sum("returned"), F.lit(0.0))).first()
    if returned in (0, total):
        return now.select("contact_id", F.lit((returned + 1) / (total + 2)).alias("return_probability"))
    model = LogisticRegression(labelCol="returned", regParam=1e-4, maxIter=50).fit(past)
    return model.transform(now).select("contact_id", vector_to_array("probability")[1].alias("return_probability"))
