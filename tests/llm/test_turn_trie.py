"""The prefix trie of conversations against a plain version. All turns are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from graphlens.llm.turn_trie import prefix_nodes, prefix_report


def _plain(turns, named=()):
    """Every node by looking at every prefix of every conversation."""
    rows = {c: [] for c in named}
    for conv, turn, role, text in turns:
        if conv is not None:
            rows.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(r)) for c, r in rows.items()}
    members = {}
    for c, path in convs.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    found = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        saved = sum((len(members[p]) - 1) * words(p) for p in below)
        ended = ",".join(map(str, sorted(c for c in own if convs[c] == path)))
        parent = min(members[path[:-1]]) if path else None
        found.add((min(own), len(path), parent, len(own), len(children), len(leaves), saved, ended))
    return found


@pytest.mark.parametrize("partitions", [1, 4, 23])
def test_equals_plain_version(spark, partitions):
    chance = random.Random(partitions)
    # A few words make many equal openings; conversation 7 has one of everyone's beginnings and goes on for long.
    turns = [(c, t, chance.choice(["u", "a"]), chance.choice(["x", "y y", None])) for c in range(90) for t in range(c % 6)]
    turns += [(c, t, "u", "the same") for c in range(100, 160) for t in range(4)]
    turns += [(c, None, None, None) for c in (3, 200)] + [(None, 1, "u", "lost")] + [(500, t, "u", "x") for t in range(120)]
    chance.shuffle(turns)
    named = [0, 6, 7, 999, 1000]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS path")
    names = spark.createDataFrame([(c,) for c in [*named, None]], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = [tuple(r) for r in prefix_nodes(frame, names).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(set(found))
    assert set(found) == _plain(turns, named)


def test_few_or_no_conversations(spark):
    frame = lambda rows: spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert prefix_report(frame([])).count() == 0
    assert {tuple(r) for r in prefix_nodes(frame([(4, 1, "u", "a b")])).collect()} == _plain([(4, 1, "u", "a b")])
    only = prefix_nodes(frame([]), spark.createDataFrame([(2,), (1,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(1, 0, None, 2, 0, 1, 0, "1,2")]
