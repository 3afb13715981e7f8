"""Physical plans: pushdown, pruning, no Python or shuffle where none is needed."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import Window
from pyspark.sql import functions as F

from bistroflow.operators.profiles import RULE_REQUIRED, fill_profile_defaults, validate_profiles
from bistroflow.operators.ranking import top_k_per_group
from bistroflow.operators.segments import build_profiles
from bistroflow.plans.rule_campaign import price_and_render
from bistroflow.sources.profiles import read_profiles
from bistroflow.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_pricing_and_rendering_add_no_shuffle_and_no_python(spark, scratch):
    path = f"{scratch}/typed"
    read_profiles(read_table(spark, data_dir("sf0.001"), "profile_docs")).write.parquet(path)
    typed = spark.read.parquet(path)
    offers = price_and_render(fill_profile_defaults(validate_profiles(typed, RULE_REQUIRED)))
    plan = plan_text(offers.select("subject", "body", "discount"))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_as_of_filter_and_column_pruning_reach_the_contact_scan(spark):
    path = data_dir("sf0.001")
    profiles = build_profiles(
        read_table(spark, path, "contacts"),
        read_table(spark, path, "tickets"),
        read_table(spark, path, "ticket_lines"),
        read_table(spark, path, "dishes"),
        "2025-09-30",
    )
    plan = plan_text(profiles)
    assert "LessThan(updated_at,2025-10-01" in plan
    contact_schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "is_deleted" in line]
    assert contact_schemas and all("phone" not in line and "given_name" not in line for line in contact_schemas)


def test_sharded_top_k_equals_a_plain_ranking(spark):
    rows = [(g, f"item{i:03d}", (i * 37) % 11) for g in ("a", "b") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, item string, n int")
    order = [F.desc("n"), F.asc("item")]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 7, ["item"], shards=5).select("g", "rank", "item").collect())
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter("rank <= 7")
    assert got == sorted(tuple(r) for r in plain.select("g", "rank", "item").collect())
