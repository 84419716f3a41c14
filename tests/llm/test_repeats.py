"""Removal of repeated passages against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from graphlens.llm import repeats


def _plain(rows, length=50):
    texts = {}
    for doc, text in rows:
        texts.setdefault(doc, set()).add((text or "").encode())
    seen, found = set(), {}
    for doc in sorted(d for d in texts if d is not None):
        own = set()
        for text in texts[doc]:
            strings = [text[i : i + length] for i in range(len(text) - length + 1)]
            gone = np.zeros(len(text) + 1, bool)
            for i, s in enumerate(strings):
                if s in seen:
                    gone[i : i + length] = True
            if len(texts[doc]) > 1:
                gone[:] = False
            spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
            kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
            found[doc, text] = (len(text), int(gone.sum()), spans, kept)
            own.update(strings)
        seen |= own
    return [found.get((d, (t or "").encode()), (len((t or "").encode()), 0, 0, (t or "").encode())) for d, t in rows]


@pytest.mark.parametrize("block", [400, 5_000, 10**7])
def test_equals_plain_version(spark, block):
    chance = random.Random(block)
    word = lambda: "".join(chance.choices("abcdeé", k=chance.randrange(1, 7)))
    pool = [" ".join(word() for _ in range(chance.randrange(5, 80))) for _ in range(25)]
    texts = [" ".join(chance.choices(pool, k=chance.randrange(1, 4)) + [word()]) for _ in range(150)]
    texts += ["x" * 49, "x" * 50, "x" * 300, "ab" * 100, "ba" * 100, " " * 120, "a" * 51 + "b" * 51, "b" * 60, None, "", "short"]
    texts += [t[3:] for t in pool] + [pool[0], pool[0] + "!" + pool[1]]
    ids = chance.sample(range(-50, 1000), len(texts))
    rows = [*zip(ids, texts, strict=True), (ids[3], texts[3]), (ids[5], "another text " + pool[2]), (None, texts[0]), (None, None)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, task string").coalesce(3)
    found = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(frame, block_bytes=block).collect()}
    assert found == {(doc, *rest) for (doc, _), rest in zip(rows, _plain(rows), strict=True)}


def test_small_blocks_split_long_texts():
    letters = np.frombuffer(random.Random(1).randbytes(3000) + bytes(16), np.uint8)
    ends = np.array([0, 1200, 1200, 1249, 3000])
    for step in (7, 500, 10_000):
        found = repeats.passages(letters, ends, 50, None, step)
        strings = [int(s) + i for s, n in zip(*found[:2], strict=True) for i in range(n)]
        assert strings == [*range(1200 - 49), *range(1249, 3000 - 49)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.repeat_digests(empty).count() == 0
