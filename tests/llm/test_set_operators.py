"""Operators over whole tables against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
import xxhash

from graphlens.llm import mixing, nearest, simhash


def _words(n, seed):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=n))


def test_near_duplicates(spark):
    base = _words(400, 1)
    texts = [base, base.upper(), base + " end", _words(300, 2), None, "", " \n", "one", "ONE", _words(300, 2).replace("w1 ", "w2 ", 1)]
    rows = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    prints = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[9 - i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[9 - i].fingerprint == f"{prints[9 - i]:016x}"
    groups = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    assert {i: r.component_id for i, r in found.items()} == groups
    assert {r.doc_id for r in simhash.keep_one(rows).collect()} == set(groups.values())
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_tree_and_split_shards_lose_no_link(spark):
    generator = np.random.default_rng(5)
    centres = generator.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for c in centres for a, b in generator.integers(0, 63, (15, 2))])
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    labels = np.arange(len(prints))
    simhash._merge(labels, *np.nonzero(near))
    assert (simhash.link_tree(prints) == labels).all()
    rows = spark.createDataFrame([(int(p), 0) for p in prints.view(np.int64)], "print long, shard long")
    shards = simhash.split_shards(rows, most=100).toPandas()
    assert shards.groupby("shard").size().max() < len(prints)
    together = shards.merge(shards, on="shard")
    pairs = set(zip(together.print_x, together.print_y, strict=True))
    signed = prints.view(np.int64)
    assert all((signed[a], signed[b]) in pairs for a, b in zip(*np.nonzero(near), strict=True))


def test_mix_meets_targets(spark):
    rows = [(i, _words(i % 40, i), ["a", "b", "c", None][min(3, i % 7)], 1) for i in range(700)] + [(5, None, "a", 1), (None, "x y", "d", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for r in found:
        source = r.row.source
        assert r.size == len((r.row.text or "").split()) and 0 <= r.taken <= 2 * r.size
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        targets[source] = r.target
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1], strict=True))
    levels = [targets[s] / weights[s] for s in sizes if targets[s] < 2 * sizes[s] - 1e-6]
    assert all(math.isclose(x, levels[0]) for x in levels)
    longest = {s: max(r.size for r in found if r.row.source == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1 for s in sizes)
    assert all(r.size == 0 or r.taken % r.size == 0 for r in found)
    order = mixing.training_order(docs)
    assert order.columns == docs.columns
    assert sum(len(r.text.split()) for r in order.collect()) == sum(taken.values())
    assert mixing.mix(docs.limit(0)).count() == mixing.training_order(docs.limit(0)).count() == 0


def test_plan_holds_every_position(spark):
    docs = spark.createDataFrame([(i, _words(i % 40, i), f"s{i % 5 % 3}") for i in range(400)], "doc_id long, text string, source string")
    plan = mixing.training_plan(docs).collect()
    assert len(plan) == 400 and all(len(r.positions) == (r.taken // r.size if r.taken else 0) for r in plan)
    assert plan == sorted(plan, key=lambda r: (r.positions[0] if r.positions else 2, r.doc_id))
    uses = sorted((p, r.doc_id) for r in plan for p in r.positions)
    assert uses == [(r.at, r.doc_id) for r in mixing.training_order(docs, "at").collect()]


@pytest.mark.parametrize("count", [12, 7000])
def test_nearest_vectors(spark, count):
    generator = np.random.default_rng(2)
    vectors = generator.normal(size=(count, 16)) * generator.uniform(0.5, 2, (count, 1))
    vectors[3] = vectors[1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [math.nan] * 16), (-4, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.search(table, table.where("vec_id % 50 = 0 or vec_id < 4")).toPandas()
    hits = total = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        score = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(count), -score)) if i != query][:20]
        assert list(own["rank"]) == list(range(1, len(own) + 1)) and len(own) == len(best)
        assert np.allclose(own["score"], score[own["vec_id"]])
        hits, total = hits + len(set(best) & set(own["vec_id"])), total + len(best)
    assert found["query_id"].min() == 0 and hits >= (0.9 if count > 100 else 1) * total
    assert nearest.search(table.limit(0), table).count() == 0


def test_large_tables_reach_the_wanted_chance():
    generator = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    queries, similarity = unit(generator.normal(size=(6, 64))), 0.3
    wide = nearest.Hashing(generator.normal(size=(2, 9, 65)), generator.random((2, 9)), 1.0, similarity, 400_000_000)
    chosen = nearest.choose(queries, 9, 1.0, similarity, 400_000_000)
    assert 0 < chosen.directions.shape[1] < 9
    assert all(len(chosen.probes(q)) <= 2 * nearest.MOST_PROBES for q in queries)
    for hashing in (wide, chosen):
        met = []
        for q in queries:
            other = generator.normal(size=(2000, 64))
            near = similarity * q + math.sqrt(1 - similarity**2) * unit(other - (other @ q)[:, None] * q)
            met.append(np.isin(hashing.buckets(near), hashing.probes(q)).any(axis=1).mean())
        assert np.mean(met) > nearest.WANTED - 0.03


def test_equal_scores_go_by_smallest_id(spark):
    bits = np.random.default_rng(4).permutation(np.arange(1, 1024))
    rows = [(i, [float(b >> k & 1) for k in range(10)]) for i, b in enumerate(bits.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.search(table, table.where("vec_id < 30")).toPandas()
    vectors = np.array([v for _, v in rows])
    for query, own in found.sort_values("rank").groupby("query_id"):
        order = np.lexsort((np.arange(len(rows)), -(vectors @ vectors[query])))
        assert list(own["vec_id"]) == [i for i in order if i != query][:20]
