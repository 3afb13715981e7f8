"""Language identification with string kernels.

Texts are compared by the n-grams they share: the kernel is the number of
n-grams of several lengths that occur in both, over the geometric mean of the
numbers in each.  A few labelled texts are landmarks; Nyström's method turns
similarities to them into features, on which kernel ridge regression fits one
scorer for each language.  Since every step after counting is linear, the
landmarks fold into one weight matrix, and a batch of texts is scored with one
matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bistroflow.llm.ngrams import presence, slices

ORDERS, BITS = (1, 2, 3, 4), 13
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row for each hashed n-gram, a column for each language


def fit_language_model(
    labelled: DataFrame,
    per_language: int = 400,
    landmarks: int = 60,
    ridge: float = 0.1,
    max_sample: int = 10_000,
    id_column: str = "doc_id",
) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (columns ``text``, ``lang`` and an id).

    The sample holds up to ``per_language`` rows of each language, chosen by
    the hash of their ids, and ``max_sample`` rows in all; ``landmarks`` of
    each language serve as landmarks.  Rows with a NULL text or language are
    left out.  Without any row, the model has no languages.
    """
    rows = labelled.select(F.col(id_column).alias("id"), "text", "lang").filter("text is not null and lang is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (
        rows.select("id", "lang").withColumn("rank", F.row_number().over(by_hash)).filter(F.col("rank") <= per_language)
        .select("id").distinct().limit(max_sample)
    )
    sample = rows.join(F.broadcast(chosen), "id").withColumn("place", F.xxhash64("id"))  # an order that text lengths don't sway
    packed = sample.mapInArrow(_packed, "lang string, place long, grams binary").limit(2 * max_sample)
    found = packed.toPandas().sort_values(["lang", "place", "grams"], ignore_index=True)
    if found.empty:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    x = np.stack([np.unpackbits(np.frombuffer(g, np.uint8)) for g in found["grams"]]).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    languages = sorted(set(found["lang"]))
    target = (found["lang"].to_numpy()[:, None] == np.array(languages, object)[None]).astype(float)
    marks = x[found.groupby("lang").cumcount().to_numpy() < landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    strong = values > 1e-6 * values.max()
    to_features = vectors[:, strong] / np.sqrt(values[strong])
    features = (x @ marks.T) @ to_features
    fitted = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(languages, (marks.T @ (to_features @ fitted)).astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct ``lang, score`` for each text, computed over the whole text.

    ``score`` is the best language's share of all positive scores, 0 to 1.
    NULL texts and texts without a letter get ``und`` with score 0, as does
    every text if the model knows no language.  Of languages with equal scores
    the first in alphabetical order wins.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, shares = [np.zeros(0, int)], [np.zeros(0)]
        for part in slices(texts):
            known = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            grams = presence(part, ORDERS, BITS)
            scores = np.maximum(grams @ model.weights, 0) if model.languages else np.zeros((len(part), 1))
            total = scores.sum(axis=1)
            top = scores.argmax(axis=1)
            best.append(np.where(known & bool(model.languages), top, len(model.languages)))
            share = np.where(total > 0, scores.max(axis=1) / np.maximum(total, 1e-30), 1 / scores.shape[1])
            shares.append(np.where(best[-1] < len(model.languages), share, 0.0))
        lang = pa.array(names[np.concatenate(best)], pa.string())
        return pa.StructArray.from_arrays([lang, pa.array(np.concatenate(shares), pa.float64())], ["lang", "score"])

    return predict(text)


def _packed(batches):
    for batch in batches:
        langs, places = batch.column("lang"), batch.column("place")
        at = 0
        for part in slices(batch.column("text")):
            packed = np.packbits(presence(part, ORDERS, BITS).astype(np.uint8), axis=1)
            grams = pa.array([row.tobytes() for row in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([langs.slice(at, len(part)), places.slice(at, len(part)), grams], ["lang", "place", "grams"])
            at += len(part)
