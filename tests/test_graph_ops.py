"""Graph operators without SQL against brute-force Python versions on small made-up graphs."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from graphlens import jobs
from graphlens.operators import graph
from graphlens.operators.statistics import compute
from graphlens.vocab import SAME_AS, TYPE

SCHEMA = "dataset string, subject string, predicate string, object string, object_kind string, datatype string, lang string"

# A made-up graph: two typed classes, untyped entities with shared and unknown
# predicates, a blank subject, a repeated row and a tie between two types.
GUESS_ROWS = [
    ("g", "e:a1", TYPE, "t:A", "iri", None, None),
    ("g", "e:a1", "p:name", "x", "literal", None, None),
    ("g", "e:a1", "p:size", "1", "literal", None, None),
    ("g", "e:a2", TYPE, "t:A", "iri", None, None),
    ("g", "e:a2", "p:name", "y", "literal", None, None),
    ("g", "e:b1", TYPE, "t:B", "iri", None, None),
    ("g", "e:b1", "p:color", "red", "literal", None, None),
    ("g", "e:b1", "p:name", "z", "literal", None, None),
    ("g", "_:n", TYPE, "t:B", "iri", None, None),
    ("g", "e:u1", "p:name", "q", "literal", None, None),
    ("g", "e:u1", "p:name", "q", "literal", None, None),
    ("g", "e:u2", "p:color", "blue", "literal", None, None),
    ("g", "e:u2", "p:size", "2", "literal", None, None),
    ("g", "e:u3", "p:unknown", "?", "literal", None, None),
    ("g", "_:m", "p:name", "blank", "literal", None, None),
    ("h", "e:u1", "p:name", "other dataset", "literal", None, None),
]


def brute_guess(rows):
    types = defaultdict(set)
    preds = defaultdict(set)
    for d, s, p, o, _k, _dt, _l in rows:
        if p == TYPE:
            types[(d, s)].add(o)
        elif not s.startswith("_:"):
            preds[(d, s)].add(p)
    members = defaultdict(set)
    for (d, s), ts in types.items():
        for t in ts:
            members[(d, t)].add(s)
    out = {}
    for (d, s), ps in preds.items():
        if (d, s) in types:
            continue
        best = None
        for (d2, t), subs in members.items():
            if d2 != d:
                continue
            shares = [sum(1 for x in subs if p in preds.get((d, x), ())) / len(subs) for p in ps]
            shared = sum(1 for v in shares if v > 0)
            if shared == 0:
                continue
            cand = (-round(sum(shares) / len(ps), 12), t, shared)
            best = cand if best is None or cand < best else best
        if best is not None:
            out[(d, s)] = (best[1], -best[0], best[2])
    return out


def test_type_guess_matches_brute_force(spark):
    df = spark.createDataFrame(GUESS_ROWS, SCHEMA)
    got = {
        (r.dataset, r.subject): (r.guessed_type, round(r.score, 9), r.shared_predicates)
        for r in graph.untyped_entity_type_guess(df).collect()
    }
    want = {k: (t, round(s, 9), n) for k, (t, s, n) in brute_guess(GUESS_ROWS).items()}
    assert got == want
    # e:u2 has p:color (B: 1/2) and p:size (A: 1/2): equal scores, the smaller type wins.
    assert got[("g", "e:u2")][0] == "t:A"
    assert ("g", "e:u3") not in got and ("h", "e:u1") not in got


def brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for d, s, p, o, *_ in rows:
        if p == SAME_AS and s != o:
            a, b = find((d, s)), find((d, o))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            cluster = min(t for _, t in members)
            for d, t in members:
                out[(d, t)] = (cluster, len(members))
    return out


def test_same_as_clusters_match_union_find(spark):
    # Made-up links: a chain, a star around a hub, a blank node, a self-link,
    # a repeated link and the same labels in a second dataset.
    links = [("a", "b"), ("b", "c"), ("c", "d"), ("hub", "x1"), ("x2", "hub"), ("x3", "hub"), ("_:z", "x3"),
             ("self", "self"), ("a", "b"), ("m", "n")]
    rows = [("d1", s, SAME_AS, o, "iri", None, None) for s, o in links]
    rows += [("d2", "a", SAME_AS, "hub", "iri", None, None), ("d1", "a", "p:other", "m", "iri", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.dataset, r.term): (r.cluster, r.size) for r in graph.same_as_clusters(df).collect()}
    assert got == brute_clusters(rows)
    assert ("d1", "self") not in got


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approximate_counts_within_three_percent(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = spark.read.parquet(f"{path}/loaded_triples.parquet")
    exact = {r.dataset: r.numEntities for r in compute("entity_count", t).collect()}
    approx = {r.dataset: r.numEntities_approx for r in graph.entity_count_approx(t).collect()}
    assert exact.keys() == approx.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.03 * n
    subj = compute("predicate_subjects", t).select("dataset", "predicate", F.col("nSubjects").alias("n"))
    for r in subj.join(graph.predicate_subjects_approx(t), ["dataset", "predicate"], "full").collect():
        assert abs(r.nSubjects_approx - r.n) <= 0.03 * r.n
    objs = compute("predicate_objects", t).select("dataset", "predicate", F.col("nObjects").alias("n"))
    for r in objs.join(graph.predicate_objects_approx(t), ["dataset", "predicate"], "full").collect():
        assert abs(r.nObjects_approx - r.n) <= 0.03 * r.n


def test_top_subjects_brute_force(spark, sf001):
    t = spark.read.parquet(f"{sf001}/loaded_triples.parquet")
    counts = defaultdict(int)
    for r in t.select("dataset", "subject").collect():
        counts[(r.dataset, r.subject)] += 1
    per = defaultdict(list)
    for (d, s), n in counts.items():
        per[d].append((-n, s))
    want = {(d, i + 1): (s, -n) for d, xs in per.items() for i, (n, s) in enumerate(sorted(xs)[:10])}
    got = {(r.dataset, r["rank"]): (r.subject, r.n_triples) for r in jobs.top_subjects(spark, sf001).collect()}
    assert got == want
