"""Blank nodes and ranks of small graphs made up for the tests, against plain versions."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np

from graphlens.operators.alignment import align_blank_nodes
from graphlens.operators.rank import entity_rank
from graphlens.operators.shapes import STATEMENT
from graphlens.session import checkpoint_root
from graphlens.vocab import TYPE

SCHEMA = ", ".join(f"{c} string" for c in STATEMENT)


def _plain_colours(statements):
    """Refine by whole multisets until the number of classes stands still."""
    blank = lambda t: t.startswith("_:")
    nodes = {(v, t) for v, s, _, o, k, *_ in statements for t, b in ((s, blank(s)), (o, k == "bnode")) if b}
    colour, count = dict.fromkeys(nodes, 0), 0
    while len(set(colour.values())) > count:
        count = len(set(colour.values()))
        forms = {n: Counter() for n in nodes}
        for v, s, p, o, k, d, lang in statements:
            if blank(s):
                forms[v, s][p, "s", ("b", colour[v, o]) if k == "bnode" else (o, k, d, lang)] += 1
            if k == "bnode":
                forms[v, o][p, "o", ("b", colour[v, s]) if blank(s) else (s, "iri", None, None)] += 1
        keys = {n: (colour[n], tuple(sorted(f.items(), key=repr))) for n, f in forms.items()}
        names = {k: i for i, k in enumerate(sorted(set(keys.values()), key=repr))}
        colour = {n: names[k] for n, k in keys.items()}
    return colour


def test_alignment_equals_plain_version(spark):
    chance = random.Random(8)
    old = []
    for i in range(60):
        o = chance.choice([("_:n%d" % chance.randrange(40), "bnode", None, None), ("ex:t%d" % (i % 3), "iri", None, None), ("x", "literal", None, chance.choice([None, "en"]))])
        old.append((chance.choice(["_:n%d" % chance.randrange(40), "ex:s"]), f"ex:p{chance.randrange(3)}", *o))
    # A chain that only its end tells apart, and a loop.
    old += [(f"_:c{i}", "ex:next", f"_:c{i + 1}", "bnode", None, None) for i in range(6)] + [("_:l", "ex:next", "_:l", "bnode", None, None)]
    name = lambda t, is_blank: "_:" + t[:1:-1] + "z" if is_blank else t
    new = [(name(s, s.startswith("_:")), p, name(o, k == "bnode"), k, d, lang) for s, p, o, k, d, lang in old[3:]]
    found = align_blank_nodes(spark.createDataFrame(old + old[:5], SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()
    colour = _plain_colours({("old", *r) for r in old} | {("new", *r) for r in new})
    sides = {v: Counter(c for (w, _), c in colour.items() if w == v) for v in ("old", "new")}
    assert {(r.version, r.node) for r in found} == set(colour) and len(found) == len(colour)
    for r in found:
        own = colour[r.version, r.node]
        assert (r.old_alike, r.new_alike) == (sides["old"][own], sides["new"][own])
        other = [n for (v, n), c in colour.items() if v != r.version and c == own]
        assert r.match == (other[0] if sides["old"][own] == sides["new"][own] == 1 else None)
    assert any(r.match for r in found)
    none = spark.createDataFrame([("ex:a", "ex:p", "ex:b", "iri", None, None)], SCHEMA)
    assert align_blank_nodes(none, none).count() == 0


def test_rank_equals_dense_solution(spark):
    chance = random.Random(2)
    links = [("d", f"ex:{chance.randrange(40)}", f"ex:p{i % 2}", f"ex:{int(chance.random() ** 3 * 60)}", "iri", None, None) for i in range(300)]
    links += [("e", "ex:a", "ex:p", "ex:a", "iri", None, None), ("f", "ex:a", TYPE, "ex:T", "iri", None, None), ("f", "ex:a", "ex:p", "x", "literal", None, None)]
    found = entity_rank(spark.createDataFrame(links + links[:50], f"dataset string, {SCHEMA}")).collect()
    pairs = {(s, o) for d, s, _, o, *_ in links if d == "d"}
    names = sorted({t for pair in pairs for t in pair})
    n = len(names)
    flow = np.zeros((n, n))
    for s, o in pairs:
        flow[names.index(o), names.index(s)] = 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    ranks = {(r.dataset, r.term): r.rank for r in found}
    assert len(found) == len(ranks) == n + 1 and abs(ranks["e", "ex:a"] - 1) < 1e-9
    assert np.allclose([ranks["d", t] for t in names], exact, rtol=0.003)


def test_rank_rounds_keep_no_terms(spark):
    term = lambda i: f"ex:{i}:" + "x" * 20_000
    links = [("d", term(i), "ex:p", term(i * i % 23), "iri", None, None) for i in range(40)]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in root.rglob("part-*"))
    before = stored()
    assert entity_rank(spark.createDataFrame(links, f"dataset string, {SCHEMA}")).count() == 40
    # Links and terms are stored once each, however many rounds follow.
    assert stored() - before < 5 * 40 * 20_000
