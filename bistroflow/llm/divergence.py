"""How far the sources of a corpus differ in their words.

Each group of documents (a language and a source) has a column of word counts
over the vocabulary of its language.  Words with the same counts everywhere are
put together, so columns become few runs of equal counts.  Two columns are then
compared run by run: where their runs overlap, the difference is computed once
and multiplied by the length of the overlap.

Probabilities are whole billionths and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters A to Z in lower case, and all bytes of characters beyond ASCII; anything else separates terms.
TERM_BYTES = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
SCALE = 10**9
ENTRIES_IN_MEMORY = 200_000
CELLS_PER_BLOCK = 200_000
PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by group; sums are written out before they take much memory."""
    counts, in_docs, entries = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = text.translate(TERM_BYTES).split()
            group = counts[lang, source]
            entries -= len(group)
            group.update(terms)
            entries += len(group)
            in_docs[lang, source].update(set(terms))
            if entries > ENTRIES_IN_MEMORY:
                yield from _written(counts, in_docs)
                counts, in_docs, entries = defaultdict(Counter), defaultdict(Counter), 0
    yield from _written(counts, in_docs)


def _written(counts: dict, in_docs: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), group in counts.items():
        columns = [
            pa.array([lang] * len(group), pa.string()),
            pa.array([source] * len(group), pa.string()),
            pa.array(list(group), pa.binary()),
            pa.array(list(group.values()), pa.int64()),
            pa.array([in_docs[lang, source][t] for t in group], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def _runs(column: np.ndarray, lengths: np.ndarray, probability) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal counts ends, in terms, and its probability."""
    last = np.flatnonzero(np.append(column[1:] != column[:-1], True))
    values, back = np.unique(column[last], return_inverse=True)
    return lengths.cumsum()[last], np.array([probability(int(v)) for v in values], np.int64)[back]


def _compare_columns(patterns: pa.Table, groups: pa.Table) -> pa.Table:
    """Sums of differences for every ordered pair of groups, over one block of a language's vocabulary.

    ``patterns`` has the counts by source that some terms share, and their number.
    """
    if not len(patterns):
        return PAIRS.empty_table()
    sources = groups["source"].to_pylist()
    totals = [n + v for n, v in zip(groups["n"].to_pylist(), groups["terms"].to_pylist())]
    counts, lengths = patterns["counts"].combine_chunks(), patterns["terms"].to_numpy()
    matrix = np.zeros((len(lengths), len(sources)), np.int64)
    at = {s: k for k, s in enumerate(sources)}
    flat = counts.flatten()
    rows = np.repeat(np.arange(len(lengths)), counts.value_lengths().to_numpy())
    matrix[rows, [at[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
    # Columns with few different counts sort first: that leaves the fewest runs in all columns together.
    varied = np.array([len(np.unique(c)) for c in matrix.T])
    order = np.lexsort(matrix.T[np.argsort(-varied, kind="stable")])
    matrix, lengths = matrix[order], lengths[order]

    runs = [_runs(matrix[:, k], lengths, lambda c, t=t: 1 + SCALE * (c + 1) // max(t, 1)) for k, t in enumerate(totals)]
    found = []
    for a, (ends_a, p_a) in enumerate(runs):
        for b, (ends_b, p_b) in enumerate(runs[:a]):
            ends = np.union1d(ends_a, ends_b)
            p, q = p_a[np.searchsorted(ends_a, ends)], p_b[np.searchsorted(ends_b, ends)]
            squares, width = (p - q) ** 2, np.diff(ends, prepend=0)
            found.append((sources[a], sources[b], int((squares // q * width).sum())))
            found.append((sources[b], sources[a], int((squares // p * width).sum())))
    lang = groups["lang"][0].as_py()
    source, item, value = zip(*found) if found else ((), (), ())
    return pa.table([[lang] * len(found), source, item, value], schema=PAIRS)


def _probability(n: str, total: str) -> str:
    """SQL for one plus the billionths of ``(n + 1) / total``, exact for any count."""
    return f"1 + (cast({SCALE} as decimal(10)) * cast({n} + 1 as decimal(19))) div cast({total} as decimal(19))"


def source_divergence(docs: DataFrame, work_path: str, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the word use of sources with each other and with their whole language.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL counts as empty, and
    other columns are ignored.  Each language keeps the terms in at least
    ``min_docs`` of its documents.  A term's probability in a group is smoothed by
    one occurrence, so it is never zero.  A difference is ``(p - q)² / q``.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has the sum
    of differences of each source (p) to each other one of its language (q), which
    is 0 if the language keeps no term.  Part ``term`` has the ``top`` terms that a
    source uses more than its language as a whole.  Ranks go by falling value,
    then by item.  ``work_path`` is a fresh folder for counts.

    The report has a row for each pair of sources of a language, so a list of
    those sources is taken to fit into a row; nothing else must.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, docs long"
    )
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("total"),
        F.sum("docs").alias("docs"),
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"),
    )
    terms.filter(F.col("docs") >= min_docs).drop("docs").write.parquet(f"{work_path}/terms")
    terms = spark.read.parquet(f"{work_path}/terms")

    in_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_n"))
    in_group = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    texts.select("lang", "source").distinct().join(in_group, ["lang", "source"], "left").join(in_lang, "lang", "left").fillna(
        0
    ).write.parquet(f"{work_path}/groups")
    groups = spark.read.parquet(f"{work_path}/groups")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_values(terms, groups, work_path)
    used = terms.select("lang", "term", "total", F.inline("counts")).join(groups.withColumnRenamed("n", "group_n"), ["lang", "source"])
    used = used.selectExpr(
        "lang", "source", "cast(term as string) as item",
        f"{_probability('n', 'group_n + terms')} as p", f"{_probability('total', 'lang_n + terms')} as q",
    )
    used = used.filter("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div q as value")
    shown = used.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
    both = pairs.withColumn("rank", F.row_number().over(ranked)).withColumn("part", F.lit("pair")).unionByName(
        shown.withColumn("part", F.lit("term"))
    )
    return both.select("lang", "source", "part", "item", "value", "rank")


def _pair_values(terms: DataFrame, groups: DataFrame, work_path: str) -> DataFrame:
    """``lang, source, item, value`` for every ordered pair of sources of a language."""
    spark = terms.sparkSession
    alike = terms.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    # A language without terms has pairs too, so each one gets a pattern of no terms.
    none = groups.select("lang").distinct().select("lang", F.array().cast(terms.schema["counts"].dataType).alias("counts"), F.lit(0).cast("long").alias("terms"))
    alike.unionByName(none).write.parquet(f"{work_path}/patterns")
    patterns = spark.read.parquet(f"{work_path}/patterns")
    widest = groups.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    blocks = patterns.count() * widest // CELLS_PER_BLOCK + 1
    dealt = patterns.withColumn("block", F.pmod(F.xxhash64("counts"), F.lit(blocks)))
    copies = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    compared = dealt.groupBy("lang", "block").cogroup(copies.groupBy("lang", "block")).applyInArrow(
        lambda left, right: _compare_columns(left, right), "lang string, source string, item string, value long"
    )
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
