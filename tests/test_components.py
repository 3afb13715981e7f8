"""Connected components against known graphs."""

from __future__ import annotations

import os
import random

from bistroflow.operators.components import connected_components
from bistroflow.operators.contacts import household_groups


def _components(spark, links, path):
    df = spark.createDataFrame(links, "a long, b long")
    return {r["node"]: r["component"] for r in connected_components(df, path).collect()}


def test_long_chain_takes_few_rounds(spark, scratch):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    got = _components(spark, list(zip(ids, ids[1:])), f"{scratch}/chain")
    assert got == {n: 0 for n in range(1, 1000)}
    assert len([d for d in os.listdir(f"{scratch}/chain") if d.startswith("round-")]) <= 15


def test_random_graph_matches_union_find(spark, scratch):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    parent = list(range(300))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = _components(spark, links + links[:20], f"{scratch}/random")
    assert got == {n: root(n) for n in range(300) if root(n) != n}


def test_no_links_and_null_ends(spark, scratch):
    assert _components(spark, [], f"{scratch}/none") == {}
    assert _components(spark, [(1, 1), (2, None)], f"{scratch}/null") == {}


def test_a_chain_of_contacts_is_one_household(spark, scratch):
    # Made-up contacts: each shares an address with the one before and a phone with the one after.
    rows = [(i, f"p{(i + 1) // 2}@example.com", f"555010{i // 2:04d}") for i in range(400)]
    current = spark.createDataFrame(rows, "contact_id long, email string, phone string")
    got = household_groups(current, f"{scratch}/households").collect()
    assert {(r["household_id"], r["household_size"]) for r in got} == {(0, 400)} and len(got) == 400
