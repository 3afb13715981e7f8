"""Quality classifier trained without labels, from votes of simple heuristics.

Several heuristics each vote good, bad or abstain on a text.  Their accuracies
are not known, so expectation-maximisation estimates them from how often they
agree, over the counts of all vote patterns of the corpus.  The resulting
probabilities label a bounded sample, on which a linear scorer over hashed
features learns to judge texts, those included on which heuristics abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistroflow.llm.bytestrings import SubstringHashes, mix, utf8_buffer
from bistroflow.llm.ngrams import slices
from bistroflow.llm.words import word_spans

GOOD, BAD, ABSTAIN = 0, 1, 2
BITS = 11


def _table(test) -> np.ndarray:
    return np.array([test(chr(b)) for b in range(256)], np.float64) * (np.arange(256) < 128)


#: Bytes that end a word of prose.
_ENDINGS = np.array([b >= 128 or chr(b).isalnum() or chr(b) in ".,;:?'\")-" for b in range(256)])
_COUNTED = np.stack(
    [_table(str.isupper), _table(str.islower), _table(lambda c: c in "#$%&*|@^~<>{}[]\\/=+_")],
    axis=1,
)
#: Full stops and question marks of Latin, Greek, Armenian, Arabic, Urdu, Indic, Ethiopic, Burmese, Khmer, Tibetan and East Asian scripts.
_STOPS = "[.?\u037e։՞؟۔।॥።፧။។།。？｡]"
#: (measure, good up to, bad from), a vote of a text with enough words; in between the heuristic abstains.
HEURISTICS = {
    "capitals": (0.15, 0.45),  # share of letters in upper case
    "symbols": (0.01, 0.04),  # share of bytes that are symbols of markup or code
    "odd_endings": (0.05, 0.3),  # share of words that end in neither a letter, a digit nor common punctuation
    "unplain": (0.12, 0.2),  # share of bytes in words that are not lower-case letters
    "stutter": (0.05, 0.15),  # share of words equal to the word before
    "repetition": (0.12, 0.3),  # share of three-word sequences that came before in the text
    "unpunctuated": (40.0, 400.0),  # words for each full stop or question mark
}
MIN_WORDS = 5
#: Lowest score of a text worth keeping: losing a good text costs nine times as much as keeping a bad one.
KEEP_FROM = 0.1


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    accuracy: dict[str, float]  # estimated share of right votes of each heuristic


def _measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures for each text, in the order of ``HEURISTICS``, and its number of words."""
    data, offsets = utf8_buffer(texts)
    starts, ends, before = word_spans(data, offsets)
    words = SubstringHashes(data).of(starts, ends)
    triples = mix(words[:-2] + mix(words[1:-1] + mix(words[2:]))) if len(words) > 2 else words[:0]
    stops = pc.fill_null(pc.count_substring_regex(texts, _STOPS), 0).to_numpy(zero_copy_only=False).tolist()
    out = np.zeros((len(texts), len(HEURISTICS)))
    for i, (a, b, first, last) in enumerate(zip(offsets[:-1], offsets[1:], before[:-1], before[1:])):
        n = last - first
        if n == 0:
            continue
        upper, lower, symbols = np.bincount(data[a:b], minlength=256) @ _COUNTED
        letters = (ends[first:last] - starts[first:last]).sum()
        own, part = words[first:last], triples[first : max(first, last - 2)]
        out[i] = (
            upper / max(1, upper + lower),
            symbols / (b - a),
            1 - np.count_nonzero(_ENDINGS[data[ends[first:last] - 1]]) / n,
            1 - (lower + np.count_nonzero(data[a:b] >= 128)) / letters,
            np.count_nonzero(own[1:] == own[:-1]) / n,
            1 - len(np.unique(part)) / max(1, len(part)) if len(part) else 0,
            n / max(stops[i], 1 / 8),
        )
    return out, np.diff(before)


def _votes(measures: np.ndarray, words: np.ndarray) -> np.ndarray:
    good, bad = np.array(list(HEURISTICS.values())).T
    votes = np.where(measures <= good, GOOD, np.where(measures >= bad, BAD, ABSTAIN))
    votes[words < MIN_WORDS] = ABSTAIN
    return votes


def vote_pattern(text: Column) -> Column:
    """All heuristics' votes on a text as one number with a base-3 digit each; NULL without words."""

    @F.arrow_udf("int")
    def run(texts: pa.Array) -> pa.Array:
        found, known = [np.zeros(0, int)], [np.zeros(0, bool)]
        for part in slices(texts):
            measures, words = _measures(part)
            found.append(_votes(measures, words) @ 3 ** np.arange(len(HEURISTICS)))
            known.append(words > 0)
        return pa.array(np.concatenate(found), pa.int32(), mask=~np.concatenate(known))

    return run(text)


def estimate_accuracies(patterns: pd.DataFrame, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over rows ``pattern, count``.

    Returns the probability of good for every possible pattern, and each
    heuristic's vote probabilities given a bad and a good text.
    """
    every = np.arange(3 ** len(HEURISTICS))
    digits = every[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    counts = np.zeros(len(every))
    np.add.at(counts, patterns["pattern"].to_numpy(int), patterns["count"].to_numpy(float))
    seen = np.stack([digits == vote for vote in (GOOD, BAD, ABSTAIN)], axis=2).astype(float)
    good = np.choose(np.minimum((digits == BAD).sum(axis=1), 2), [0.9, 0.3, 0.05])
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        given = np.einsum("cp,phv->chv", weight, seen) + 1.0
        given /= given.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(prior)[:, None] + np.einsum("phv,chv->cp", seen, np.log(given))
        now = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(now - good).max() < 1e-6:
            break
        good = now
    return good, given


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features: shares of letter-shape n-grams, and the level of each measure."""
    data, offsets = utf8_buffer(texts)
    measures, words = _measures(texts)
    good, bad = np.array(list(HEURISTICS.values())).T
    levels = np.clip(4 * (measures - good) / (bad - good), -1, 5).astype(int) + 1
    columns = mix((np.arange(len(HEURISTICS)) * 16 + levels + 7).astype(np.uint64)) >> np.uint64(64 - BITS)
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    codes = _SHAPES[data]
    for n in (1, 2, 4):
        rolled = np.full(max(0, len(codes) - n + 1), n, np.uint32)
        for k in range(n):
            rolled = (rolled ^ codes[k : len(codes) - n + 1 + k]) * np.uint32(0x85EBCA6B)
            rolled ^= rolled >> np.uint32(13)
        rolled >>= np.uint32(32 - BITS)
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if b - a >= n:
                out[i] += np.bincount(rolled[a : b - n + 1], minlength=1 << BITS) / (b - a - n + 1)
    np.add.at(out, (np.arange(len(texts))[:, None], columns.astype(int)), 0.5)
    return out, words


_SHAPES = np.array(
    [1 if chr(b).isupper() and b < 128 else 2 if chr(b).islower() or b >= 128 else 3 if chr(b).isdigit() else b + 8 for b in range(256)],
    np.uint32,
)


def fit_quality_model(docs: DataFrame, sample: int = 3000, id_column: str = "doc_id") -> QualityModel:
    """Fit on ``docs`` (a ``text`` column and an id), without labels.

    Vote patterns are counted over all rows; the linear scorer is trained on
    the ``sample`` rows with the smallest hashes of their ids.  Texts without
    words take no part.  An empty table gives a model that scores every text 0.5.
    """
    rows = docs.select(F.col(id_column).alias("id"), "text")
    patterns = rows.select(vote_pattern(F.col("text")).alias("pattern")).filter("pattern is not null")
    good, given = estimate_accuracies(patterns.groupBy("pattern").count().toPandas())
    chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(sample).distinct()
    found = rows.join(F.broadcast(chosen), "id").mapInArrow(_packed, "pattern int, features binary").toPandas()
    names = list(HEURISTICS)
    accuracy = {h: float((given[1, i, GOOD] + given[0, i, BAD]) / (2 - given[:, i, ABSTAIN].sum())) for i, h in enumerate(names)}
    if found.empty:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0, accuracy)
    found = found.sort_values(["pattern", "features"], ignore_index=True)
    x = np.stack([np.frombuffer(f, np.float32) for f in found["features"]]).astype(float)
    weights, bias = _logistic(x, good[found["pattern"].to_numpy(int)])
    return QualityModel(weights.astype(np.float32), bias, accuracy)


def _logistic(x: np.ndarray, target: np.ndarray, ridge: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    step = 4 / np.linalg.norm(x.T @ x / len(x), 2)
    w, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50))) - target
        new = ahead - step * (x.T @ error / len(x) + ridge * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w[:-1], float(w[-1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a whole text is good; 0 for NULL texts and texts without words."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for part in slices(texts):
            features, words = _features(part)
            score = 1 / (1 + np.exp(-np.clip(features @ model.weights.astype(float) + model.bias, -50, 50)))
            scores.append(np.where(words > 0, score, 0.0))
        return pa.array(np.concatenate(scores))

    return run(text)


def _packed(batches):
    for batch in batches:
        for part in slices(batch.column("text")):
            features, words = _features(part)
            pattern = _votes(*_measures(part)) @ 3 ** np.arange(len(HEURISTICS))
            rows = np.flatnonzero(words > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pattern[rows], pa.int32()), pa.array([features[i].tobytes() for i in rows], pa.binary())],
                ["pattern", "features"],
            )
