"""Remove every long string that occurs more than once in a corpus.

The method follows prefix-free parsing.  A rolling hash over short windows sets
triggers, always at the same places of equal strings, and cuts the corpus into
phrases.  Every string of ``length`` bytes belongs to the phrase of its first
trigger, and so is known by its left part (a suffix of a dictionary phrase) and
its right part (the text that follows in the parse).  Equal strings therefore
meet at equal phrase contexts, and whole phrases are settled at once:

1. A phrase whose core, the bytes common to all its strings, occurs only once
   can hold no repeat.
2. Where the whole context of a phrase occurs again, all its strings repeat.
3. What is left lies around the borders of repeated passages.  One phrase for
   each distinct context is cut into narrow cells, which are settled in the
   same way, and then into single strings.

Full suffix order isn't needed: at a fixed length it comes down to equality of
contexts, which counts with map-side sums establish, however common a passage.
Passages of so many words are found in the same way, in texts that hold a code
of a few bytes for each word.
Texts are joined twice, compressed, and ranges of positions travel otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistroflow.llm.bytestrings import SubstringHashes, mix, small_batches, utf8_buffer
from bistroflow.llm.words import word_spans

GRAM = 16  # bytes that set a trigger
CELL = 16  # strings settled together around the borders of passages
CODE = 4  # bytes that stand for a word
KEY = ["id", "text_hash"]


def remove_repeats(
    docs: DataFrame,
    work_path: str,
    length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int | None = None,
) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` in place of the text.

    ``kept`` is the text's UTF-8 bytes without each byte covered by a string of
    ``length`` bytes that also starts anywhere else in ``docs``, the same text
    included.  All strings are judged on the input, so every copy goes.
    ``n_spans`` counts the maximal removed runs.

    With ``words``, every passage of so many words that occurs again goes as
    well, however short its words are and whatever space is between them.

    Strings don't cross texts.  NULL texts count as empty; texts shorter than
    both limits are kept whole.  Ids may be NULL or repeated: repeated rows are
    copies of each other like any other rows.  Other columns pass through;
    one with the name of a new column is replaced.
    """
    if length < 2 * GRAM + CELL:
        raise ValueError(f"length must be at least {2 * GRAM + CELL}")
    if words is not None and words * CODE < 2 * GRAM + CELL:
        raise ValueError(f"words must be at least {(2 * GRAM + CELL) // CODE}")
    spark = docs.sparkSession
    others = [c for c in docs.columns if c != text_column]
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("id"),
        F.hash(text_column).alias("text_hash"),
        F.col(text_column).alias("text"),
    )

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_path}/{name}")
        return spark.read.parquet(f"{work_path}/{name}")

    long_texts = texts.filter(F.octet_length("text") >= length).select(*KEY, "text")
    spans = _repeated(long_texts, length, stored).withColumn("words", F.lit(False))
    if words is not None:
        # So many words take at least a byte each, and one between them.
        wordy = texts.filter(F.octet_length("text") >= 2 * words - 1).select(*KEY, "text")
        passages = _repeated(wordy, words * CODE, lambda df, name: stored(df, f"word-{name}"), _word_codes)
        first, last = F.ceil(F.col("low") / CODE).cast("int"), F.floor(F.col("high") / CODE).cast("int")
        passages = passages.select(*KEY, first.alias("low"), last.alias("high"), F.lit(True).alias("words"))
        spans = spans.unionByName(passages.filter("low <= high"))
    spans = spans.groupBy(KEY).agg(F.collect_list(F.struct("low", "high", "words")).alias("repeats"))
    spans = stored(spans, "spans")
    joined = texts.select("row", *KEY, _compressed("text").alias("packed")).join(spans, KEY, "left")
    cut = joined.withColumn("cut", _removed(length, words)(F.col("packed"), *[F.col(f"repeats.{c}") for c in ("low", "high", "words")]))
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    return cut.select(*[F.col("row")[c].alias(c) for c in others if c not in new], *[F.col("cut")[c].alias(c) for c in new])


def _repeated(texts: DataFrame, length: int, stored, view: Callable | None = None) -> DataFrame:
    """Ranges of the positions at which strings of ``length`` bytes start that also start elsewhere.

    ``view`` turns texts, as bytes and offsets, into what is compared in their place.
    """
    phrases = stored(
        texts.mapInArrow(
            _parse(length, view), "id long, text_hash int, at int, low int, high int, core long, content long"
        ),
        "phrases",
    )
    whole, contexts = _settle(phrases.withColumn("open", F.lit(True)), stored, "phrase")
    wanted = contexts.groupBy(KEY).agg(F.collect_list(F.struct("at", "low", "high", "open")).alias("ranges"))
    cells = stored(
        texts.withColumn("text", _compressed("text"))
        .join(wanted, KEY)
        .mapInArrow(
            _cut(length, view),
            "id long, text_hash int, at int, low int, high int, core long, open boolean, before binary, after binary",
        ),
        "cells",
    )
    cells = cells.withColumn("content", F.xxhash64("before", "after", F.col("at") - F.col("low")))
    partly, borders = _settle(cells, stored, "cell")
    single = _single_strings(borders)
    again = single.groupBy("string").agg(F.count("*").alias("n"), F.max("open").alias("any")).filter("n > 1 and any")
    singly = single.filter("open").join(again, "string", "left_semi").select(*KEY, "low", F.col("low").alias("high"))
    return whole.unionByName(partly).unionByName(singly)


def _word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``CODE`` bytes for each word in place of the texts, and the offsets between those."""
    starts, ends, before = word_spans(data, offsets)
    return SubstringHashes(data).of(starts, ends).astype(np.uint32).view(np.uint8), before * CODE


def _settle(rows: DataFrame, stored, name: str) -> tuple[DataFrame, DataFrame]:
    """Settle ranges of strings by how often their cores and contents occur.

    Returns the open ranges whose content occurs again, and one range for each
    content wherever a core has several.  The latter stay open if theirs
    occurred once, and serve the others for comparison if not.
    """
    # What is grouped by core is stored before it is joined by core: only then can Spark split a core that many texts share.
    cores = stored(
        rows.groupBy("core").agg(F.count("*").alias("n"), F.max("open").alias("any")).filter("n > 1 and any").select("core"),
        f"{name}-cores",
    )
    shared = stored(rows.join(cores, "core", "left_semi"), f"{name}-shared")
    others = [c for c in shared.columns if c not in ("core", "content")]
    contents = stored(
        shared.groupBy("core", "content").agg(F.count("*").alias("n"), F.min(F.struct(*others)).alias("first")),
        f"{name}-contents",
    )
    again = contents.filter("n > 1").select("core", "content")
    settled = shared.filter("open").join(again, ["core", "content"], "left_semi").select(*KEY, "low", "high")
    several = stored(
        contents.groupBy("core").agg(
            F.count("*").alias("contents"), F.max((F.col("n") == 1) & F.col("first.open")).alias("any")
        ).filter("contents > 1 and any").select("core"),
        f"{name}-several",
    )
    left = contents.join(several, "core", "left_semi").select(
        "core", "first.*", (F.col("n") == 1).alias("once")
    )
    return settled, left.withColumn("open", F.col("open") & F.col("once")).drop("once")


def _single_strings(cells: DataFrame) -> DataFrame:
    """Every string of the cells, named by its core and what it has on either side of it."""
    positions = cells.withColumn("low", F.explode(F.sequence("low", "high")))
    offset = (F.col("at") - F.col("low")) % CELL
    left = F.substring("before", F.octet_length("before") - offset + 1, offset)
    right = F.substring("after", F.lit(1), CELL - 1 - offset)
    return positions.select(*KEY, "low", "open", F.xxhash64("core", offset, left, right).alias("string"))


def _compressed(column: str) -> Column:
    """Zstandard halves what shuffling texts takes, compared with Spark's default codec."""

    @F.arrow_udf("struct<size: long, data: binary>")
    def run(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", compression_level=1)
        raw = texts.cast(pa.large_binary())
        sizes = pa.array([None if x is None else len(x) for x in map(_buffer, raw)], pa.int64())
        data = pa.array([None if x is None else codec.compress(x, asbytes=True) for x in map(_buffer, raw)], pa.binary())
        return pa.StructArray.from_arrays([sizes, data], ["size", "data"])

    return run(column)


def _buffer(value: pa.Scalar) -> pa.Buffer | None:
    return value.as_buffer() if value.is_valid else None


def _plain(packed: pa.Array) -> list[bytes | None]:
    codec = pa.Codec("zstd")
    sizes, data = packed.field("size").to_pylist(), packed.field("data")
    return [None if n is None else codec.decompress(x.as_buffer(), n, asbytes=True) if n else b"" for n, x in zip(sizes, data)]


def _parse(length: int, view: Callable | None):
    reach = length // 2  # a string's first trigger lies among its first so many bytes

    def phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_buffer(batch.column("text"))
        if view:
            data, offsets = view(data, offsets)
        hashes = SubstringHashes(data)
        grams = hashes.all_of_length(GRAM)
        ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < reach:  # the smallest of the next `reach` hashes, the first of equal ones
            step = min(width, reach - width)
            ranked = np.minimum(ranked[:-step], ranked[step:])
            width += step
        at = (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:])])
        at = at[start]
        first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        last = np.append(first[1:], len(start))[: len(first)] - 1
        low, high, at = start[first], start[last], at[first]
        core = hashes.of(at, at + length - reach + 1)
        content = mix(hashes.of(low, high + length) + (at - low).astype(np.uint64))
        row = np.searchsorted(offsets, low, side="right") - 1
        base = offsets[row]
        whole = [batch.column(c).take(pa.array(row)) for c in KEY]
        places = [pa.array((x - base).astype(np.int32)) for x in (at, low, high)]
        return pa.RecordBatch.from_arrays(
            [*whole, *places, pa.array(core.view(np.int64)), pa.array(content.view(np.int64))],
            [*KEY, "at", "low", "high", "core", "content"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(phrases, small_batches(batches, "text"))

    return run


def _cut(length: int, view: Callable | None):
    names = [*KEY, "at", "low", "high", "core", "open", "before", "after"]

    def cells(key: tuple, text: bytes, ranges: list[dict]) -> pa.RecordBatch:
        hashes = SubstringHashes(np.frombuffer(text, np.uint8))
        at, low, high = (np.array([r[c] for r in ranges], np.int64) for c in ("at", "low", "high"))
        near, far = (at - high) // CELL, (at - low) // CELL  # first and last cell, counted back from the trigger
        n = far - near + 1
        owner = np.repeat(np.arange(len(n)), n)
        cell = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + near[owner]
        at = at[owner]
        start, end = at - cell * CELL, at - cell * CELL - CELL + 1 + length  # of the bytes that the cell's strings share
        low, high = np.maximum(low[owner], start - CELL + 1), np.minimum(high[owner], start)
        core = mix(hashes.of(start, end) + cell.astype(np.uint64))
        before = [text[a:b] for a, b in zip(low.tolist(), start.tolist())]
        after = [text[a:b] for a, b in zip(end.tolist(), (high + length).tolist())]
        size = len(owner)
        columns = [
            pa.repeat(pa.scalar(key[0], pa.int64()), size),
            pa.repeat(pa.scalar(key[1], pa.int32()), size),
            *(pa.array(x.astype(np.int32)) for x in (at, low, high)),
            pa.array(core.view(np.int64)),
            pa.array(np.array([r["open"] for r in ranges])[owner]),
            pa.array(before, pa.binary()),
            pa.array(after, pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in KEY))
            for i, key in enumerate(keys):
                text = _plain(batch.column("text").slice(i, 1))[0]
                if view:
                    text = view(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0].tobytes()
                yield cells(key, text, batch.column("ranges")[i].as_py())

    return run


def _removed(length: int, words: int | None):
    def ranges(whole: bytes, low: np.ndarray, high: np.ndarray, by_word: np.ndarray) -> Iterator[tuple[int, int]]:
        """Starts and ends of what goes, in order."""
        start, end = low.astype(np.int64), high.astype(np.int64) + length
        if by_word.any():
            starts, ends, _ = word_spans(np.frombuffer(whole, np.uint8), np.array([0, len(whole)]))
            start[by_word], end[by_word] = starts[low[by_word]], ends[high[by_word] + words - 1]
        order = np.argsort(start)
        return zip(start[order].tolist(), end[order].tolist())

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def run(packed: pa.Array, low: pa.Array, high: pa.Array, by_word: pa.Array) -> pa.Array:
        rows = []
        for i in range(len(packed)):
            whole = _plain(packed.slice(i, 1))[0] or b""
            kept, end, spans = [], 0, 0
            if low[i].is_valid:
                found = (x[i].values.to_numpy(zero_copy_only=False) for x in (low, high, by_word))
                for a, b in ranges(whole, *found):
                    if a > end or not spans:
                        kept.append(whole[end:a])
                        spans += 1
                    end = max(end, b)
            kept = b"".join([*kept, whole[end:]])
            rows.append((kept, len(whole), len(whole) - len(kept), spans))
        kept, *numbers = zip(*rows) if rows else [()] * 4
        arrays = [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)]
        return pa.StructArray.from_arrays(arrays, ["kept", "n_bytes", "n_removed", "n_spans"])

    return run


def as_text(kept: Column) -> Column:
    """The remaining bytes as text, without characters of which a part was removed."""

    @F.arrow_udf("string")
    def run(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else v.decode(errors="ignore") for v in values.to_pylist()], pa.string())

    return run(kept)
