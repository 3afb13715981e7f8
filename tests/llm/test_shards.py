"""Shuffling into shards: laws of the permutation and of the shards.  The rows are made up."""

from __future__ import annotations

import numpy as np
import pytest

from bistroflow.llm.shards import Permutation, assign_shards

SCHEMA = "doc_id long, text string, slot string, number long, tags map<string,int>"


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 97, 4096, 100_003])
def test_every_number_has_one_place_and_can_be_recovered(size):
    numbers = np.arange(size)
    places = Permutation(size, seed=7).places(numbers)
    assert np.array_equal(np.sort(places), numbers)
    assert np.array_equal(Permutation(size, seed=7).numbers(places), numbers)


def test_the_order_looks_random_and_depends_on_the_seed():
    numbers = np.arange(100_000)
    one, other = Permutation(100_000, 1).places(numbers), Permutation(100_000, 2).places(numbers)
    assert abs(np.corrcoef(numbers, one)[0, 1]) < 0.02 and abs(np.corrcoef(one, other)[0, 1]) < 0.02
    assert (np.diff(one) == 1).sum() < 10


def test_numbers_beyond_four_billion():
    numbers = np.random.default_rng(1).integers(0, 10**13, 1000)
    permutation = Permutation(10**13)
    assert np.array_equal(permutation.numbers(permutation.places(numbers)), numbers)


def rows(n: int) -> list[tuple]:
    odd = [(None, None, "mine", 5, None)] * 40 + [(3, "", None, None, {"a": 1}), (3, "same id", None, None, None)]
    return odd + [(i, "x" * (i % 7), "own", i, None) for i in range(10, 10 + n)]


def test_shards_are_equal_complete_and_reproducible(spark, scratch):
    made = rows(300)
    found = []
    for run, order in enumerate((made, made[::-1])):
        docs = spark.createDataFrame(order, SCHEMA).repartition(run + 2)
        out = assign_shards(docs, f"{scratch}/{run}", shards=8, seed=3)
        assert out.columns == ["doc_id", "text", "number", "tags", "shard", "slot"]
        found.append(sorted(out.collect(), key=lambda r: (r["shard"], r["slot"])))
    assert found[0] == found[1]
    slots = [[r["slot"] for r in found[0] if r["shard"] == s] for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    key = lambda r: tuple(map(str, r))
    assert sorted(((r["doc_id"], r["text"], r["number"]) for r in found[0]), key=key) == sorted(((r[0], r[1], r[3]) for r in made), key=key)


def test_an_empty_table_has_no_places(spark, scratch):
    assert assign_shards(spark.createDataFrame([], SCHEMA), scratch + "/empty").count() == 0
