"""Fill-in-middle texts against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from graphlens.llm import infill

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = UNITS.findall(text)
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, low), (low, high), (high, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    if d % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version(spark, monkeypatch):
    chance = random.Random(3)
    letters = ["a", "é", "日", " ", "  ", "\n", "\x0b", "\x85", " ", "<", ">", "P", "S", "M", "\x00", "🙂", "word"]
    texts = ["".join(chance.choices(letters, k=chance.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", " \n\t", "one", "a <P> b", "x" * 100_000 + " y", " word" * 50_000, "<<", "a<P", "\\0 \\1"]
    rows = [*enumerate(texts), (None, "no id here"), (None, None), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored(infill.F.col("output"), infill.F.col("form")))
    found = found.collect()
    assert [tuple(r)[1:6] for r in found] == [_plain(i, t) for i, t in rows]
    assert [r.back for r in found] == [t or "" for _, t in rows]
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert infill.infill_digests(docs.limit(0)).count() == 0


def test_blocks_cover_every_row(monkeypatch):
    monkeypatch.setattr(infill, "BLOCK_BYTES", 10)
    texts = infill.pa.array(["abcd", "", "x" * 50, "", "ab", "cdefgh", "i", "jklmnopqrst"])
    found = [*infill.blocks(texts)]
    assert [i for a, b in found for i in range(a, b)] == [*range(8)]
    assert len(found) > 3
