"""Ingested tables stay right when nothing is rejected, ids look like numbers, or a file was mended."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphlens.functions.escapes import decode_literal
from graphlens.operators.components import connected_components
from graphlens.plans.ingest import ingest
from graphlens.sources.registry import default_name

GOOD, BAD = "<http://a.example/s> <http://a.example/p> <http://a.example/o> .", "no statement"
IDS = ("001234567890123456789012", "64123456789012345678e123")


def _lines(spark, *values):
    rows = [(f"in/{i}.nt", 1, value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


def test_ingest_rerun(spark, tmp_path):
    registry = spark.createDataFrame(
        [(name, name, [f"in/{i}.nt"]) for i, name in enumerate(IDS)],
        "dataset_id string, dataset_name string, paths array<string>",
    )
    paths = str(tmp_path / "triples"), str(tmp_path / "quarantine")
    clean = ingest(_lines(spark, GOOD, GOOD), registry, *paths)
    assert clean.quarantine.count() == 0
    assert {r.dataset_id for r in clean.triples.collect()} == set(IDS)
    assert [r.dataset_id for r in ingest(_lines(spark, GOOD, BAD), registry, *paths).quarantine.collect()] == [IDS[1]]
    mended = ingest(_lines(spark, BAD, GOOD), registry, *paths)
    assert [r.dataset_id for r in mended.quarantine.collect()] == [IDS[0]]
    assert [r.dataset_id for r in mended.triples.collect()] == [IDS[1]]


def test_byte_order_mark_in_literals(spark):
    written = ["a\\uFEFFb", "\\uFEFFb", "a\\U0000FEFFb", "\\U0000FEFF"]
    rows = spark.createDataFrame([(w,) for w in written], "w string").select(decode_literal(F.col("w")))
    assert [r[0] for r in rows.collect()] == ["a\ufeffb", "\ufeffb", "a\ufeffb", "\ufeff"]


def test_name_without_paths(spark):
    rows = spark.createDataFrame([([],), (["a/b.v2.nt"],), (None,)], "paths array<string>")
    assert [r[0] for r in rows.select(default_name(F.col("paths"))).collect()] == [None, "b.v2", None]


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    hub = [(100, i) for i in range(101, 160)] + [(101, 100)]
    edges = spark.createDataFrame(chain + hub + [(200, 200), (None, 3)], "u long, v long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {200: 200}
    assert connected_components(edges.limit(0)).count() == 0
