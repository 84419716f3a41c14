"""Votes, beliefs and overlaps in the search for personal data; all addresses and numbers are made up."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from graphlens.llm.personal_data import beliefs, find_personal_data
from graphlens.llm.spans import running

DOCS = "doc_id int, text string"


def _plain_beliefs(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The same estimate over single candidates instead of counted patterns."""
    belief = votes.mean(1)
    for _ in range(rounds):
        true, total = belief.sum(), len(votes)
        yes = (belief @ votes + 1) / (true + 2)
        no = ((1 - belief) @ votes + 1) / (total - true + 2)
        odds = math.log((true + 1) / (total - true + 1)) + np.where(votes, np.log(yes / no), np.log((1 - yes) / (1 - no))).sum(1)
        belief = 1 / (1 + np.exp(-odds))
    return belief


def test_beliefs_equal_plain_estimate_and_find_the_truth():
    chance = np.random.default_rng(3)
    truth = chance.random(4000) < 0.4
    right = np.array([0.9, 0.8, 0.75, 0.95])
    votes = np.where(chance.random((4000, 4)) < right, truth[:, None], ~truth[:, None])
    kinds, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = beliefs([Row(votes=v.tolist(), count=int(n)) for v, n in zip(kinds, counts, strict=True)])
    assert np.allclose(np.array(found)[which], _plain_beliefs(votes))
    assert ((np.array(found)[which] > 0.5) == truth).mean() > 0.95


def test_likely_spans_join_the_sure_ones(spark):
    rows = [(i, f"Call +1 (212) 555-{i:04} or write to a.b{i}@example.com") for i in range(40)]
    rows += [(100 + i, f"Pay by card 4111 1111 1111 {end} today") for i, end in enumerate([1111] * 30 + [1112])]
    rows += [(200, "Call (212) 555-0199 now"), (201, "order 9999 8888 7777 6661"), (202, None), (203, "")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    kinds = lambda doc_id: [s.kind for s in found[doc_id].spans]
    # The local number inside a full one is not listed beside it.
    assert kinds(0) == ["phone", "email"] and len(found[0].sure) == 2
    assert kinds(200) == ["phone"] and found[200].sure == []
    # One mistyped digit doesn't make a card number harmless.
    assert kinds(130) == ["card"] and found[130].sure == []
    assert kinds(201) == kinds(202) == kinds(203) == []


def test_long_texts_with_many_spans(spark):
    n = 40_000
    docs = spark.createDataFrame([(1, "word jo.e@example.com, " * n)], DOCS)
    row = find_personal_data(docs).select(F.size("spans").alias("n"), F.element_at("spans", -1).alias("last")).first()
    assert row.n == n and row.last.end == 23 * n - 2


def test_running_totals(spark):
    lists = [[], [5], [3, 1, 4, 1, 5, 9, 2, 6, 5]]
    rows = spark.createDataFrame([(v,) for v in lists], "v array<int>").select("v", running(F.col("v"), lambda a, b: a + b).alias("r"))
    assert all(r.r == np.cumsum(r.v).tolist() for r in rows.collect())
