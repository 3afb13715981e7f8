"""Word use of sources against a plain comparison of every term.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from bistroflow.llm import divergence
from bistroflow.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "source string, text string, lang string, n int, term string"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(rows, min_docs=3, top=200):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for source, text, lang, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [lower(t) for t in TERM.findall(text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in groups if g == lang)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share, overall = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            p = share[s]
            pairs = [(sum((p[t] - share[o][t]) ** 2 // share[o][t] for t in kept), o) for o in sources if o != s]
            used = [((p[t] - overall[t]) ** 2 // overall[t], t) for t in kept if counts[lang, s][t] and p[t] > overall[t]]
            for part, found, limit in (("pair", pairs, None), ("term", used, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "ka Lo mi éN 語 ß Ö".split() for b in "ra so TU ve x".split()]
    made = []
    for i in range(400):
        source = "hot" if i % 3 == 0 else f"s{i % 5}"
        text = " ".join(rng.choice(words[: 10 + 5 * (i % 6)]) for _ in range(rng.randint(0, 40)))
        made.append((source, text, ["en", "fr"][i % 2], i, "own"))
    odd = [(None, None, None), (None, "Only here", "xx"), ("a", "", "xx"), ("b", "12 -- 34\x00", "xx"), ("a", "don't_stop", "en")]
    return made + [(*r, None, None) for r in odd * 2] + [("long", "Word " * 50_000, "en", 1, None)]


def test_matches_a_comparison_of_every_term(spark, scratch, rows):
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), scratch + "/d").collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(rows)


def test_small_blocks_and_early_sums_change_nothing(spark, scratch, rows, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS_PER_BLOCK", 40)
    monkeypatch.setattr(divergence, "ENTRIES_IN_MEMORY", 5)
    got = source_divergence(spark.createDataFrame(rows, SCHEMA), scratch + "/d", min_docs=2, top=7).collect()
    assert {tuple(r) for r in got} == expected(rows, min_docs=2, top=7)


def test_no_documents_give_no_rows(spark, scratch):
    assert source_divergence(spark.createDataFrame([], SCHEMA), scratch + "/d").count() == 0
