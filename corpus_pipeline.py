"""From raw documents to packed training batches.

Each stage takes the documents that the one before it kept, and all but the
last return the columns of ``documents``.  ``run`` writes every stage's result
as Parquet and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.llm.language import UNKNOWN, fit_language_model, predict_language
from bistroflow.llm.near_copies import near_duplicates
from bistroflow.llm.packing import pack_sequences
from bistroflow.llm.quality import KEEP_FROM, fit_quality_model, quality_score
from bistroflow.llm.queries import byte_tokens
from bistroflow.llm.repeats import as_text, remove_repeats
from bistroflow.session import new_run_dir, use_small_text_batches
from bistroflow.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language; fill in missing languages."""
    use_small_text_batches(spark)
    model = fit_language_model(docs)
    found = docs.select(*COLUMNS, predict_language(F.col("text"), model)["lang"].alias("found"))
    if not model.languages:  # nothing to learn from: only texts without letters can be told
        return found.filter(F.regexp_like("text", F.lit(r"\p{L}"))).select(*COLUMNS)
    return found.filter(F.col("found") != UNKNOWN).withColumn("lang", F.coalesce("lang", "found")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds clearly bad."""
    use_small_text_batches(spark)
    model = fit_quality_model(docs)
    return docs.select(*COLUMNS).filter(quality_score(F.col("text"), model) >= KEEP_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    use_small_text_batches(spark)
    groups = near_duplicates(docs, new_run_dir(spark, "near-duplicates"), words=5, percent=80)
    return docs.select(*COLUMNS).join(groups.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 50 words, and strings of 400 bytes, that occur again anywhere; documents keep what is left."""
    use_small_text_batches(spark)
    cut = remove_repeats(docs.select(*COLUMNS), new_run_dir(spark, "repeats"), length=400, words=50)
    text = cut.withColumn("text", as_text(F.col("kept")))
    return text.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal all documents into padded batches of byte tokens."""
    return pack_sequences(docs, byte_tokens(F.col("text")))


STAGES = [
    ("language", identify_languages),
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("repeats", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
