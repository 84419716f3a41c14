"""Similar labels and structural blocks of small graphs made up for the tests, against plain versions."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from graphlens.operators.matching import link_candidates, similar_labels
from graphlens.operators.summary import structural_blocks, structural_summary
from graphlens.vocab import LABEL, LITERAL

FIELDS = "subject string, predicate string, object string, object_kind string, datatype string, lang string"


def _pieces(label):
    label = " ".join(unicodedata.normalize("NFC", label).lower().split())
    return label, {label[i : i + 3] for i in range(max(1, len(label) - 2))}


def test_link_candidates_equal_all_pairs(spark):
    chance = random.Random(7)
    words = ["river", "Rivers", "lake", "north", "étang", "étang", "old town", "🙂🙂", "a", "of"]
    label = lambda: chance.choice([" ", "  ", "\n"]).join(chance.choices(words, k=chance.choice([1, 2, 3, 6])))
    rows = [(str(d), f"ex:{chance.randrange(80)}", LABEL, label(), "literal", None, chance.choice([None, "en"])) for d in range(3) for _ in range(70)]
    rows += [("0", "_:b", LABEL, "river", "literal", None, None), ("1", "ex:e", LABEL, " ", "literal", None, None), ("1", "ex:e", "ex:p", "lake", "literal", None, None)]
    owners = defaultdict(set)
    for d, s, p, o, *_ in rows:
        if p == LABEL and not s.startswith("_:") and o.strip():
            owners[d, _pieces(o)[0]].add(s)
    own = [(d, next(iter(s)), _pieces(text)[1]) for (d, text), s in owners.items() if len(s) == 1]
    best = {}
    for (d, s, x), (e, t, y) in combinations(sorted(own, key=lambda r: r[:2]), 2):
        if d != e and s != t and (score := len(x & y) / len(x | y)) >= 0.7:
            best[d, s, e, t] = max(score, best.get((d, s, e, t), 0))
    found = link_candidates(spark.createDataFrame(rows + rows[:9], "dataset_id string, " + FIELDS)).collect()
    assert {tuple(r)[:4]: r.similarity for r in found} == best and len(found) == len(best)
    assert any(v < 1 for v in best.values())


@pytest.mark.parametrize("least", [0.25, 0.7, 0.9])
def test_similar_labels_of_all_lengths(spark, least):
    chance = random.Random(5)
    texts = {"aaa", "aaaa", "ab", "abc"}
    for size in (4, 6, 12, 30, 34, 36, 48, 90):
        for _ in range(6):
            text = "".join(chance.choices("abcdefgh", k=size))
            texts |= {text, text[:-1], text + "x", text[: size // 2] + "y" + text[size // 2 :], text + text[:9]}
    texts = sorted(texts)
    pieces = [_pieces(t)[1] for t in texts]
    scores = {(i, j): len(x & y) / len(x | y) for (i, x), (j, y) in combinations(enumerate(pieces), 2)}
    found = similar_labels(spark.createDataFrame(list(enumerate(texts)), "id int, label string"), least)
    rows = found.collect()
    assert {(min(r.one, r.two), max(r.one, r.two)): r.similarity for r in rows} == {k: v for k, v in scores.items() if v >= least}
    assert len(rows) == len({frozenset(r[:2]) for r in rows})
    # Labels that meet are measured at once: no candidates are gathered to drop repeated ones.
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("depth", [1, 2, None])
def test_blocks_equal_plain_refinement(spark, depth):
    chance = random.Random(3)
    node = lambda: chance.choice(["ex:", "_:"]) + str(chance.randrange(30))
    rows = []
    for _ in range(60):
        end = chance.choice([(node(), "iri", None, None), ("x", "literal", None, "en"), ("7", "literal", "ex:int", None)])
        rows.append(("d", node(), f"ex:p{chance.randrange(2)}", *end))
    rows += [("d", f"ex:c{i}", "ex:next", f"ex:c{i + 1}", "iri", None, None) for i in range(5)]
    nodes = {s for _, s, *_ in rows} | {o for _, _, _, o, k, *_ in rows if k != "literal"}
    colour, count, rounds = dict.fromkeys(nodes, 0), 0, 0
    while len(set(colour.values())) > count and rounds != depth:
        count, rounds = len(set(colour.values())), rounds + 1
        forms = {n: set() for n in nodes}
        for _, s, p, o, k, d, _ in rows:
            forms[s].add((p, d or LITERAL) if k == "literal" else (p, colour[o]))
        names = {}
        colour = {n: names.setdefault((colour[n], frozenset(forms[n])), len(names)) for n in sorted(nodes)}
    least = {c: min(n for n in nodes if colour[n] == c) for c in colour.values()}
    table = spark.createDataFrame(rows + rows[:5], "dataset string, " + FIELDS)
    assert {(r.node, r.block) for r in structural_blocks(table, depth).collect()} == {(n, least[c]) for n, c in colour.items()}
    if depth:
        links = Counter((least[colour[s]], p, (d or LITERAL) if k == "literal" else least[colour[o]]) for _, s, p, o, k, d, _ in set(rows))
        sizes = Counter(least[c] for c in colour.values())
        found = structural_summary(table, depth).collect()
        assert {(r.block, r.predicate, r.target): (r.nodes, r.links) for r in found} == {k: (sizes[k[0]], n) for k, n in links.items()}
