"""Literal ranges, inferred statements, VoID descriptions and updated profiles of small graphs made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from graphlens.operators.inference import DOMAIN, RANGE, STATEMENT, SUB_CLASS, SUB_PROPERTY, inferred_statements
from graphlens.operators.ranges import XSD, literal_ranges
from graphlens.plans.catalogue import describe, void_lines
from graphlens.plans.incremental import stored_profiles, update_profiles
from graphlens.plans.many import profile_many
from graphlens.session import work_folder
from graphlens.sources import ntriples as nt
from graphlens.sources import tables
from graphlens.vocab import TYPE

# Of each datatype: valid texts from the smallest value to the largest, texts of no place in the order, malformed texts.
RANGES = {
    "integer": (["-100000000000000000000000", "-12", "-3", "0", "9", "10", "+011", "99999999999999999999999999999999999999999999"], [], ["", " 1", "1.0", "1e3", "٣", "1\n"]),
    "int": (["-2147483648", "-0", "2147483647"], [], ["2147483648", "-2147483649", "0x1"]),
    "long": (["-9223372036854775808", "9223372036854775807"], [], ["9223372036854775808", "-9223372036854775809"]),
    "decimal": (["-1.55", "-1.5", "-.5", "-0.05", "0.", "0.05", ".5", "1.5", "1.55", "10.5", "100"], [], [".", "1e3", "INF", "1,5"]),
    "double": (["-INF", "-1e3", "-0.0", "5e-324", "9", "1E1", "INF"], ["NaN"], ["Infinity", "nan", "1d", "e3"]),
    "float": (["-3.5", "1e-3", "2e30"], ["NaN"], ["2e", "--1"]),
    "date": (["-0004-02-29", "0000-01-01", "1999-12-31", "2024-02-29+14:00", "2024-02-29", "2024-02-29-05:00", "12024-01-01"], [], ["2023-02-29", "2024-04-31", "1900-02-29", "24-01-01", "2024-1-1", "2024-01-01+15:00"]),
    "dateTime": (
        ["2024-01-01T00:30:00+01:00", "2023-12-31T23:30:00.25Z", "2023-12-31T24:00:00", "2024-01-01T00:00:00.5", "2024-01-01T00:00:01Z"],
        [],
        ["2024-01-01", "2024-01-01T24:00:01", "2024-01-01T10:60:00", "2024-01-01T10:00"],
    ),
}


def test_ranges_order_by_value(spark):
    rows, expected = [], set()
    for name, (valid, aside, bad) in RANGES.items():
        # Every neighbouring pair is a property of its own, so the whole order is tested.
        for i, pair in enumerate(zip(valid, valid[1:], strict=False)):
            texts = [*reversed(pair), *aside, *bad, pair[0]]
            rows += [("d", f"ex:{i}", XSD + name, text) for text in texts]
            expected.add(("d", f"ex:{i}", XSD + name, len(texts), len(bad), *pair))
    rows += [("d", "ex:none", XSD + "float", "NaN"), ("d", "ex:none", XSD + "float", "x"), ("d", "ex:none", XSD + "string", "1")]
    rows += [("d", "ex:ties", XSD + "decimal", text) for text in ("1.0", "1", "01", "+1")]
    expected |= {("d", "ex:none", XSD + "float", 2, 1, None, None), ("d", "ex:ties", XSD + "decimal", 4, 0, "+1", "+1")}
    found = literal_ranges(spark.createDataFrame(rows, "dataset_id string, predicate string, datatype string, object string"))
    assert {tuple(r) for r in found.collect()} == expected


def _implied(stated):
    known = set(stated)
    while True:
        new = set()
        for d, a, rule, *b in known:
            for e, s, p, *o in known:
                if d != e:
                    continue
                node = o[1] != "literal"
                new |= {(d, s, TYPE, *b)} if rule == DOMAIN and p == a else set()
                new |= {(d, o[0], TYPE, *b)} if rule == RANGE and p == a and node else set()
                new |= {(d, s, b[0], *o)} if rule == SUB_PROPERTY and p == a and b[1] == "iri" else set()
                new |= {(d, s, p, *b)} if rule == SUB_CLASS and p in (TYPE, SUB_CLASS) and node and o[0] == a else set()
                new |= {(d, s, p, *b)} if rule == p == SUB_PROPERTY and node and o[0] == a else set()
        if new <= known:
            return known - set(stated)
        known |= new


def test_inference_equals_plain_rules(spark):
    chance, iri = random.Random(8), lambda o: (o, "iri", None, None)
    rows = []
    for d in "de":
        rows += [(d, f"C{i}", SUB_CLASS, *iri(f"C{i + 1}")) for i in range(6)] + [(d, "C6", SUB_CLASS, *iri("C4"))]
        rows += [(d, f"p{i}", SUB_PROPERTY, *iri(f"p{chance.randrange(5)}")) for i in range(4)]
        rows += [(d, "p1", DOMAIN, *iri("C1")), (d, "p2", RANGE, *iri("C5")), (d, "p3", SUB_PROPERTY, "_:b", "bnode", None, None)]
        # A property that makes new rules, and a range that is a text.
        rows += [(d, "narrower", SUB_PROPERTY, *iri(SUB_CLASS)), (d, "D", "narrower", *iri("C0")), (d, "x1", TYPE, *iri("D"))]
        rows += [(d, "p0", RANGE, "C9", "literal", None, "en")]
        rows += [(d, f"x{chance.randrange(6)}", f"p{chance.randrange(5)}", *iri(f"x{chance.randrange(6)}")) for _ in range(6)]
        rows += [(d, "_:x", "p2", "text", "literal", None, "en"), (d, "x2", "p2", "_:y", "bnode", None, None)]
    schema = ", ".join(f"{c} string" for c in STATEMENT)
    found = [tuple(r) for r in inferred_statements(spark.createDataFrame(rows + rows[:9], schema)).collect()]
    assert len(found) == len(set(found)) and set(found) == _implied(rows)
    assert inferred_statements(spark.createDataFrame([], schema)).collect() == []


def test_void_counts_distinct_statements(spark):
    link, typing = "object_relational", "typing"
    rows = [
        ("a", "http://a/1", TYPE, "http://a/C", "iri", None, None, typing),
        ("a", "http://a/1", TYPE, "http://a/C", "iri", None, None, typing),
        ("a", "_:1", TYPE, "http://a/D", "iri", None, None, "bnode_triple"),
        ("a", "http://a/1", "http://a/p", "http://b/1", "iri", None, None, link),
        ("a", "http://a/2", "http://a/p", "x", "literal", None, "en", "dt_relational"),
        ("a", "http://a/2", "http://a/p", "x", "literal", None, None, "dt_relational"),
    ]
    triples = spark.createDataFrame(rows, "dataset_id string, " + ", ".join(f"{c} string" for c in (*STATEMENT[1:], "kind")))
    registry = spark.createDataFrame(
        [("a", ["a/"], ["http://a/"]), ("b", None, ["http://b/"]), ("c", ["c/"], None)], "dataset_id string, paths array<string>, home array<string>"
    )
    numbers = describe(triples, registry)
    found = defaultdict(dict)
    for d, part, term, measure, value in numbers.collect():
        assert (part, term, measure) not in found[d]
        found[d][part, term, measure] = value
    sizes = {"triples": 5, "entities": 2, "classes": 2, "properties": 2, "distinctSubjects": 3, "distinctObjects": 5}
    assert found["a"] == {("dataset", "", m): n for m, n in sizes.items()} | {
        ("classPartition", "http://a/C", "entities"): 1,
        ("propertyPartition", TYPE, "triples"): 2,
        ("propertyPartition", "http://a/p", "triples"): 3,
        ("linkset", "b", "triples"): 1,
    }
    assert found["c"] == {("dataset", "", m): 0 for m in sizes} and set(found) == {"a", "c"}
    written = void_lines(numbers).withColumn("file", F.lit("f")).withColumn("line_no", F.lit(1))
    assert nt.rejected_lines(written).isEmpty() and nt.parse_triples(written).count() == written.count()


def test_updated_profiles_equal_whole_ones(spark, sf0001):
    lines, registry = tables.lines(spark, sf0001), tables.registry(spark, sf0001)
    late = F.crc32("file") % 2 == 0
    store = work_folder(spark, "store")
    rows = lambda df, value: {(r.dataset_id, r.field, r.key, r.measure): round(r[value], 9) for r in df.collect() if r[value] is not None}
    update_profiles(lines.where(~late), registry, store)
    change = update_profiles(lines.where(late), registry, store)
    whole = rows(profile_many(lines, registry), "value")
    assert rows(change, "after") == whole
    assert rows(change, "before") == rows(profile_many(lines.where(~late), registry), "value") != whole
    again = update_profiles(lines.where(late), registry, store)
    assert again.where("not before <=> after").isEmpty() and rows(stored_profiles(spark, store), "value") == whole
