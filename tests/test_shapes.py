"""Schema patterns and version deltas of small graphs made up for the tests."""

from __future__ import annotations

from collections import Counter

from graphlens.operators.graph import dangling_links
from graphlens.operators.shapes import schema_patterns, version_delta
from graphlens.sources import ntriples as nt
from graphlens.sources.registry import in_paths
from graphlens.vocab import LITERAL, THING, TYPE

XSD_INTEGER = "http://www.w3.org/2001/XMLSchema#integer"
GRAPH = [
    f"<ex:a> <{TYPE}> <ex:Person> .",
    f"<ex:a> <{TYPE}> <ex:Person> .",
    f"<ex:a> <{TYPE}> <ex:Agent> .",
    f"<ex:b> <{TYPE}> <ex:Town> .",
    "<ex:a> <ex:lives> <ex:b> .",
    "<ex:a> <ex:lives> <ex:b> .",
    "<ex:a> <ex:lives> <ex:c> .",
    '<ex:c> <ex:name> "C"@en .',
    f'<ex:b> <ex:size> "3"^^<{XSD_INTEGER}> .',
    "<ex:b> <ex:part> _:x .",
]


def _lines(spark, rows):
    return spark.createDataFrame([(f, i, v) for i, (f, v) in enumerate(rows)], "file string, line_no long, value string")


def test_schema_patterns(spark):
    lines = _lines(spark, [("g.nt", line) for line in GRAPH])
    triples = nt.statements(nt.parse_lines(lines)).selectExpr("'d' AS dataset_id", "*")
    found = {tuple(r)[1:4]: r.triples for r in schema_patterns(triples).collect()}
    expected = Counter()
    for own in ("ex:Person", "ex:Agent"):
        expected[own, "ex:lives", "ex:Town"] = 2
        expected[own, "ex:lives", THING] = 1
    expected[THING, "ex:name", LITERAL] = expected["ex:Town", "ex:size", XSD_INTEGER] = 1
    assert found == dict(expected)


def test_version_delta(spark):
    same = "<ex:a> <ex:p> <ex:b> ."
    lines = _lines(
        spark,
        [("old/1.nt", same), ("old/1.nt", '<ex:a> <ex:p> "b" .'), ("older.nt", "<ex:no> <ex:p> <ex:b> .")]
        + [("new/1.nt", same + " # again"), ("new/2.nt", same), ("new/2.nt", '<ex:a> <ex:p> "b"@en .'), ("new/2.nt", "junk")],
    )
    version = lambda *paths: nt.parse_triples(in_paths(lines, list(paths)))
    found = {(r.change, r.object, r.lang) for r in version_delta(version("old/"), version("new/1.nt", "new/2.nt")).collect()}
    assert found == {("removed", "b", None), ("added", "b", "en")}
    assert version_delta(version("old/"), version("old/")).count() == 0
    assert version_delta(version("old/"), version()).count() == 2


def test_dangling_links(spark):
    registry = spark.createDataFrame(
        [("1", ["a/"], ["a.test"]), ("2", ["b/"], ["b.test/", None]), ("3", ["none/"], ["b.test/x"]), ("4", None, ["b.test"]), ("5", [], None)],
        "dataset_id string, paths array<string>, home array<string>",
    )
    links = [
        ("1", "http://a.test/1", "http://b.test/x"),
        ("1", "http://a.test/1", "http://b.test/x"),
        ("1", "http://a.test/1", "http://b.test/y"),
        ("1", "http://a.test/1", "http://a.test/2"),
        ("1", "http://a.test/1", "http://a.test/1"),
        ("2", "http://b.test/y", "http://elsewhere.test/"),
    ]
    triples = spark.createDataFrame(links, "dataset_id string, subject string, object string").selectExpr("*", "'object_relational' AS kind")
    found = {tuple(r) for r in dangling_links(triples, registry).collect()}
    assert found == {
        ("1", "2", "http://b.test/x", 2),
        ("1", "3", "http://b.test/x", 2),
        ("1", "1", "http://a.test/2", 1),
    }
