"""A quality classifier learnt from trusted good texts and unlabelled ones.

Good examples are easy to trust; a list of everything that is bad doesn't exist. So the classifier sees good
texts and a sample of the whole corpus, of which an estimated share is good as well. The risk on bad texts is
what the corpus's risk leaves after the good texts' part is taken off. That difference can't really be
negative; where it becomes so, the model fits noise, and the step is turned round (Kiryo et al., 2017).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most texts of each sort, good and unlabelled, that the classifier is fitted to.
FIT_ROWS = 20_000
LEAST_SCORE = 0.3

# Bytes by class: lower case, capitals, digits, white space, line ends, sentence marks, other marks, symbols,
# bars, exclamations, and the bytes of characters beyond ASCII.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".,;:", "'\"()-/", "#*$%&<>", "|", "!?")
LENGTHS = (0, 5, 20, 50, 100, 300, 1000)
FEATURES = (len(CLASSES) + 1) ** 2 + len(LENGTHS) + 10

_CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _number, _letters in enumerate(CLASSES):
    _CLASS_OF[list(_letters.encode())] = _number


def describe(text: str | None) -> np.ndarray:
    """Features of a whole text: neighbouring byte classes, length, and how well it can be compressed."""
    data = (text or "").encode()
    kinds = len(CLASSES) + 1
    classes = _CLASS_OF[np.frombuffer(data, np.uint8)]
    pairs = np.bincount(classes[:-1] * kinds + classes[1:], minlength=kinds**2) if len(data) > 1 else np.zeros(kinds**2)
    words = len(data.split())
    lengths = [words > least for least in LENGTHS]
    # Repetition shows in the packed size; texts of different length pack differently, hence the steps.
    packed = len(zlib.compress(data, 1)) / max(1, len(data))
    steps = np.clip((packed - 0.05 * np.arange(10)) / 0.05, 0, 1)
    return np.concatenate([np.sqrt(pairs / max(1, len(data))), lengths, steps]).astype(np.float32)


@dataclass(frozen=True)
class Model:
    """A network with one hidden layer."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        inner = np.maximum(_with_one((features - self.mean) / self.scale) @ self.hidden, 0)
        return _sigmoid(_with_one(inner) @ self.out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 24, rounds: int = 400) -> Model:
    """Minimise the non-negative risk with logistic loss, by Adam over all rows at once."""
    rows = np.vstack([good, unlabelled]).astype(float)
    mean, scale = rows.mean(0), rows.std(0) + 1e-3
    x = _with_one((rows - mean) / scale)
    is_good = np.arange(len(rows)) < len(good)
    random = np.random.default_rng(0)
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), random.normal(0, units**-0.5, units + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    share = np.where(is_good, prior / max(1, len(good)), 1 / max(1, len(unlabelled)))
    for step in range(1, rounds + 1):
        inner = np.maximum(x @ weights[0], 0)
        top = _with_one(inner)
        guess = _sigmoid(top @ weights[1])
        as_bad = -np.log(np.maximum(1 - guess, 1e-12)) * share
        if as_bad[~is_good].sum() >= as_bad[is_good].sum():
            # Good rows: pulled up as good, and taken off the corpus's risk as bad, which leaves a constant pull.
            slope = np.where(is_good, (guess - 1) - guess, guess) * share
        else:
            slope = np.where(is_good, guess, -guess) * share
        back = np.outer(slope, weights[1][:-1]) * (inner > 0)
        for w, m, g in zip(weights, moments, [x.T @ back, top.T @ slope], strict=True):
            g = g + 1e-4 * w
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
            w -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, *weights)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit the classifier; None without any good text.

    The good share is estimated from all labels outside the held-out part. The texts to fit to are chosen by
    hash from the whole tables, at most ``FIT_ROWS`` of each sort.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    pick = lambda ids: ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    sorts = pick(known.where("quality = 1")).withColumn("good", F.lit(True)).unionByName(
        pick(docs.where(~held_out(F.col("doc_id")))).withColumn("good", F.lit(False))
    )

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: describe(t).tobytes(), na_action=None)

    # Two lists of bounded length, so they may be broadcast.
    chosen = docs.join(F.broadcast(sorts.groupBy("doc_id").agg(F.collect_list("good").alias("sorts"))), "doc_id")
    rows = chosen.select("sorts", features(F.col("text")).alias("features")).collect()
    pile = {g: [np.frombuffer(r["features"], np.float32) for r in rows if g in r["sorts"]] for g in (True, False)}
    if not pile[True] or not pile[False]:
        return None
    return fit(np.stack(pile[True]), np.stack(pile[False]), min(float(prior), 0.99))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, quality)`` marks good texts with 1. The score, from 0 to 1, only depends on the text; null
    and empty texts are scored as texts without words. Without any good text to learn from, all score 0.5.
    Repeated rows are scored alike; other columns are ignored.
    """
    model = learn(docs.select("doc_id", "text"), labels.select("doc_id", "quality"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series(0.5, index=texts.index, dtype=float)
        return pd.Series(model.score(np.stack([describe(t) for t in texts])), index=texts.index)

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
