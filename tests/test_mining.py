"""Keys, frequent sets and shared values of small graphs made up for the tests, against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from graphlens.operators.itemsets import frequent_predicate_sets, value_overlaps
from graphlens.operators.keys import class_keys
from graphlens.operators.shapes import STATEMENT
from graphlens.vocab import TYPE

SCHEMA = "dataset string, " + ", ".join(f"{c} string" for c in STATEMENT)


def _graph(seed):
    chance = random.Random(seed)
    rows = []
    for s in range(45):
        subject = f"ex:{s}" if s % 5 else f"_:{s}"
        rows += [("d", subject, TYPE, f"ex:C{c}", "iri", None, None) for c in range(3) if chance.random() < 0.5]
        for p in range(5):
            for _ in range(chance.choice([0, 1, 1, 1, 2])):
                kind = chance.choice(["iri", "literal", "literal", "bnode"])
                value = f"_:{chance.randrange(9)}" if kind == "bnode" else f"v{chance.randrange(3 + 2 * p)}"
                rows.append(("d", subject, f"ex:p{p}", value, kind, None, chance.choice([None, None, "en"]) if kind == "literal" else None))
    rows += [("e", f"ex:{i}", p, "v1", "literal", None, None) for i in range(12) for p in ("ex:a", "ex:b", "ex:rare")[: 2 + (i == 0)]]
    return rows + rows[:30]


def _key(o, lang):
    return o if lang is None else f"{o}@{lang}"


def _subsets(items):
    return [set(c) for k in range(1, len(items) + 1) for c in combinations(sorted(items), k)]


def test_class_keys_equal_enumeration(spark):
    rows = _graph(4)
    values, classes = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for d, s, p, o, _, _, lang in rows:
        if p == TYPE:
            classes[d, o].add(s)
        else:
            values[d, s][p].add(_key(o, lang))
    expected = set()
    for (d, c), members in classes.items():
        keys = []
        for own in _subsets({p for s in members for p in values[d, s]}):
            seen = [tuple(frozenset(values[d, s][p]) for p in sorted(own)) for s in members if own <= set(values[d, s])]
            if len(seen) == len(set(seen)) and not any(k <= own for k in keys):
                keys.append(own)
                if len(seen) > 1:
                    expected.add((d, c, tuple(sorted(own)), len(seen), len(members)))
    found = [(r.dataset, r["class"], tuple(r.predicates), r.covered, r.instances) for r in class_keys(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert max(len(k[2]) for k in expected) > 1
    assert class_keys(spark.createDataFrame([], SCHEMA)).collect() == []


def test_frequent_sets_equal_enumeration(spark):
    rows = _graph(5)
    own = defaultdict(lambda: defaultdict(set))
    for d, s, p, *_ in rows:
        own[d][s].add(p)
    expected = set()
    for d, subjects in own.items():
        sets = {frozenset(c): sum(c <= o for o in subjects.values()) for c in _subsets(set().union(*subjects.values()))}
        for c, n in sets.items():
            if n / len(subjects) >= 0.1 and not any(c < other and n == m for other, m in sets.items()):
                expected.add((d, tuple(sorted(c)), n, n / len(subjects)))
    found = [(r.dataset, tuple(r.predicates), r.subjects, r.share) for r in frequent_predicate_sets(spark.createDataFrame(rows, SCHEMA), 0.1).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert frequent_predicate_sets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_value_overlaps_equal_intersections(spark):
    rows = _graph(6)
    values = defaultdict(set)
    for d, _, p, o, kind, _, lang in rows:
        if kind != "bnode":
            values[d, p].add(_key(o, lang))
    pairs = combinations(sorted(values), 2)
    expected = {(*a, *b, len(values[a]), len(values[b]), n) for a, b in pairs if (n := len(values[a] & values[b]))}
    found = [tuple(r) for r in value_overlaps(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
