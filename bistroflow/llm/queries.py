"""The operators applied to whole tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.llm import whitening
from bistroflow.llm.divergence import source_divergence
from bistroflow.llm.html import extract_text
from bistroflow.llm.language import fit_language_model, predict_language
from bistroflow.llm.near_copies import near_duplicates
from bistroflow.llm.neighbours import fit_router, nearest_neighbours, usable_vectors
from bistroflow.llm.packing import pack_sequences
from bistroflow.llm.pieces import decode_pieces, encode_pieces, read_model
from bistroflow.llm.quality import KEEP_FROM, fit_quality_model, quality_score
from bistroflow.llm.repeats import remove_repeats
from bistroflow.llm.shards import assign_shards
from bistroflow.session import new_run_dir
from bistroflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles at similarity 0.85."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), new_run_dir(spark, "near-duplicates"), words=3, percent=85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters of them that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    predicted = docs.select("doc_id", "held_out", predict_language(F.col("text"), model).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether to keep it: only clearly bad ones go."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs)
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= KEEP_FROM)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = remove_repeats(docs, new_run_dir(spark, "repeats"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return nearest_neighbours(vectors, queries, fit_router(vectors), new_run_dir(spark, "neighbours"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte tokens with an end token each, packed into padded batches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_sequences(docs, byte_tokens(F.col("text")))


def byte_tokens(text: Column) -> Column:
    """Tokens of a text for a model that reads UTF-8 bytes, with one to end it; NULL counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back.

    ``tokenizers`` is the folder of ``piece_bpe_32k.model``, by default that in TOKENIZER_DIR.
    """
    model = read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.withColumn("piece_ids", encode_pieces(F.col("text"), model))
    restored = F.coalesce(decode_pieces(F.col("piece_ids"), model) == F.col("text"), F.col("text").isNull())
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", restored.alias("restored"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle into eight shards.

    Shards differ by one row at most, which is law ``rows``.  ``text_crc32`` and
    ``size`` (bytes, and one more) tell the text without carrying it along.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", byte_tokens(F.col("text")).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(docs, new_run_dir(spark, "shards"), shards=8)
    no_shard = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", no_shard)


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of each source differs from other sources and from its language."""
    return source_divergence(read_table(spark, data_dir, "documents"), new_run_dir(spark, "divergence"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 32 leading components, a row for each component.

    Entries are first rounded down to 64ths and shifted, so that their sums are
    whole numbers.  ``deviation`` is the squared distance from the mean in units
    of ``1 / n``; it is NULL where it exceeds a long.
    """
    vectors = whitening.usable_vectors(read_table(spark, data_dir, "embeddings"))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = vectors.select("vec_id", whole.alias("embedding"))
    model = whitening.fit_whitening(vectors, new_run_dir(spark, "whitening"))
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    sums = F.lit([int(s) for s in model.sums])
    apart = F.zip_with("embedding", sums, lambda x, s: (x * model.count - s).cast("decimal(19)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38)"), lambda total, d: (total + d * d).cast("decimal(38)"))
    placed = vectors.select(
        "vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode(whitening.whitened(F.col("embedding"), model)).alias("at", "whitened")
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return placed.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
