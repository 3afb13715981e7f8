"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

Signatures follow circulant MinHash: one permutation scrambles the shingle
space, a second one, shifted circularly by k, gives the k-th coordinate, so two
permutations serve the whole signature.  Both are bijections of 32-bit numbers,
which need no tables.  Documents that agree on a whole band of coordinates are
candidates, and a link counts only after comparing the full shingle sets.

Documents with equal sets are one class from the start.  In each bucket of
candidates, all classes are compared with one of them, the hub; copies of one
text link up that way without pairing everything with everything.  Buckets
that still hold several components get another hub once more.  Whatever is
left then is compared completely, the classes outside the bucket's main
component with all others: members are dealt into blocks of bounded size, and
each task compares two blocks, returning only links that join components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistroflow.llm.bytestrings import mix, small_batches
from bistroflow.llm.words import shingle_sets
from bistroflow.operators.components import connected_components

BANDS, ROWS = 32, 5  # misses a pair of similarity 0.8 three times in a million, one of 0.85 hardly ever
HUB_ROUNDS = 2
BLOCK, BLOCK_SHINGLES = 512, 1_000_000  # about how many members of a bucket a block has at most, and how many shingles


def near_duplicates(
    docs: DataFrame, work_path: str, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rows ``doc_id, n_shingles, component_id, kept``, one for each row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` hundredths of their union.  ``component_id`` is the
    smallest id reachable over links; ``kept`` marks the document that bears it.

    NULL, empty and blank texts have no shingles and stay on their own.  Texts
    of fewer than ``words`` words are linked only with texts of the same words.
    Rows with a NULL id are returned with a NULL component and are kept.
    Repeated ids give repeated rows.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    docs.mapInArrow(_signer(words), "doc_id long, n_shingles long, set_id long, bands array<long>").write.parquet(
        f"{work_path}/signatures"
    )
    signed = spark.read.parquet(f"{work_path}/signatures")
    classes = (
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.min("bands").alias("bands"))
    )
    classes.write.parquet(f"{work_path}/classes")
    classes = spark.read.parquet(f"{work_path}/classes")
    members = classes.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members.join(sizes, "bucket").withColumn("component", F.col("rep")).write.parquet(f"{work_path}/buckets")
    buckets = spark.read.parquet(f"{work_path}/buckets")
    docs.join(buckets.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    ).write.parquet(f"{work_path}/candidates")
    texts = spark.read.parquet(f"{work_path}/candidates")

    links = spark.createDataFrame([], "a long, b long")
    found = spark.createDataFrame([], "node long, component long")
    for step in range(HUB_ROUNDS + 1):
        if step < HUB_ROUNDS:
            pairs = _hub_pairs(buckets, step, percent)
            both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            compared = both.mapInArrow(_comparer(words, percent), "a long, b long")
        else:
            blocks = _blocks(buckets).join(texts.withColumnRenamed("doc_id", "rep"), "rep")
            compared = blocks.groupBy("bucket", "first", "second").applyInArrow(_block_comparer(words, percent), "a long, b long")
        compared.write.parquet(f"{work_path}/links-{step}")
        new = spark.read.parquet(f"{work_path}/links-{step}")
        if not new.isEmpty():
            links = links.unionByName(new)
            found = connected_components(links, f"{work_path}/components-{step}")
        if step < HUB_ROUNDS:
            _open_buckets(buckets, found).write.parquet(f"{work_path}/open-{step}")
            buckets = spark.read.parquet(f"{work_path}/open-{step}")
            if buckets.isEmpty():
                break
    return _label(signed, classes, found)


def _label(signed: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Give every document its class's component."""
    components = classes.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", "n_shingles", F.coalesce("component", "rep").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(components, ["set_id", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _hub_pairs(buckets: DataFrame, step: int, percent: int) -> DataFrame:
    """Pair each bucket's members with its hub of this round, unless their sizes or components rule a new link out."""
    hubs = buckets.groupBy("bucket").agg(
        F.min_by(F.struct("rep", "n_shingles", "component"), F.xxhash64("rep", "bucket", F.lit(step))).alias("hub")
    )
    small, large = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    return (
        buckets.join(hubs, "bucket")
        .filter((F.col("component") != F.col("hub.component")) & (100 * small >= percent * large))
        .select(F.greatest("rep", "hub.rep").alias("a"), F.least("rep", "hub.rep").alias("b"))
        .distinct()
    )


def _open_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Buckets with their members' new components, where more than one is left and not every pair was compared."""
    labelled = (
        buckets.drop("component")
        .join(found.withColumnRenamed("node", "rep"), "rep", "left")
        .withColumn("component", F.coalesce("component", "rep"))
    )
    still = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return labelled.filter("size > 2").join(still.filter("low < high").select("bucket"), "bucket")


def _blocks(buckets: DataFrame) -> DataFrame:
    """Deal each bucket's members into blocks, and these to pairs of a ``first`` and a ``second`` block.

    Members of the main component have blocks of their own, numbered after the
    others, and no two of these meet.  A first block is also compared with
    itself where ``within`` is set, which is in its pair with the last block.
    Buckets with the same members are taken once.
    """
    content = buckets.groupBy("bucket").agg(F.bit_xor(F.xxhash64("rep")).alias("content"), F.mode("component").alias("main"))
    once = content.groupBy("content").agg(F.min_by(F.struct("bucket", "main"), "bucket").alias("x")).select("x.*")
    members = buckets.join(once, "bucket").withColumn("outside", F.col("component") != F.col("main"))

    def needed(which: Column) -> Column:
        shingles = F.sum(F.when(which, F.col("n_shingles")))
        return F.ceil(F.greatest(F.count_if(which) / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")

    counts = members.groupBy("bucket").agg(needed(F.col("outside")).alias("n_outside"), needed(~F.col("outside")).alias("n_main"))
    number, last = F.xxhash64("rep"), F.col("n_outside") + F.col("n_main") - 1
    own = F.when(F.col("outside"), F.pmod(number, "n_outside")).otherwise(F.col("n_outside") + F.pmod(number, "n_main")).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("outside"), last).otherwise(F.col("n_outside") - 1))
    dealt = members.join(counts, "bucket").withColumn("own", own).withColumn("other", F.explode(others)).filter("own != other")
    first, second = F.least("own", "other"), F.greatest("own", "other")
    return dealt.select(
        "bucket", first.alias("first"), second.alias("second"), "rep", "component", "own", (second == last).alias("within")
    )


def _signer(words: int):
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)
    salt = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(77))

    def sign(shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(len(shifts), 0xFFFFFFFF, np.uint32)
        scrambled = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(scrambled), 1024):
            np.minimum(lowest, _permute(shifts[:, None] + scrambled[None, i : i + 1024]).min(axis=1), out=lowest)
        bands = salt.copy()
        for row in lowest.reshape(BANDS, ROWS).T:
            bands = mix(bands + row)
        return bands

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sizes, ids, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                ids.append(int(np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))) if len(shingles) else 0)
                bands.append(sign(shingles) if len(shingles) else np.zeros(0, np.uint64))
            lengths = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            values = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(ids, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lengths), pa.array(values)),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    return run


def _permute(x: np.ndarray) -> np.ndarray:
    """A bijection of 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share enough of their union."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    at = np.searchsorted(a, b)
    common = int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _comparer(words: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for y in small_batches(batches, "text_a") for x in small_batches([y], "text_b")):
            sets = zip(shingle_sets(batch.column("text_a"), words), shingle_sets(batch.column("text_b"), words))
            yield batch.select(["a", "b"]).filter(pa.array([_similar(a, b, percent) for a, b in sets], pa.bool_()))

    return run


def _block_comparer(words: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("own")
        reps, parts = group.column("rep").to_pylist(), group.column("component").to_pylist()
        n_first = pc.sum(pc.equal(group.column("own"), group.column("first"))).as_py()
        within = group.column("within")[0].as_py()
        sets = [s for batch in small_batches(group.to_batches(), "text") for s in shingle_sets(batch.column("text"), words)]
        sizes, every = np.array([len(s) for s in sets]), np.concatenate(sets)
        starts = np.cumsum(sizes) - sizes
        root = {part: part for part in parts}

        def top(part):
            while root[part] != part:
                part = root[part]
            return part

        links = []
        for i in range(n_first):
            after = i + 1 if within else n_first
            if after == len(sets):
                break
            rest = every[starts[after] :]
            at = np.minimum(np.searchsorted(sets[i], rest), len(sets[i]) - 1)
            common = np.add.reduceat((sets[i][at] == rest).astype(np.int64), starts[after:] - starts[after])
            for j in np.flatnonzero(100 * common >= percent * (sizes[after:] + len(sets[i]) - common)).tolist():
                low, high = sorted((top(parts[i]), top(parts[after + j])))
                if low != high:
                    root[high] = low
                    links.append((reps[i], reps[after + j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run
