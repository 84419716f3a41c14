from __future__ import annotations

import math

import pytest
from graphlens.operators.frames import Frames
from graphlens.operators.statistics import BY_NAME, compute
from graphlens.plans.profile import profile_rows, statistic_results
from graphlens.sources import ntriples as nt
from graphlens.sources.registry import namespaces_by_name

RES = "http://shop.example.org/resource/"
ONT = "http://shop.example.org/ontology/"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
FOAF = "http://xmlns.com/foaf/0.1/"
DBR = "http://dbpedia.org/resource/"
EXT = "http://geo.example.net/id/"

# A small shop graph made up for the test; the repeated ont:knows line is deliberate.
SHOP = [
    f"<{RES}a> <{RDF}type> <{ONT}Person> .",
    f"<{RES}a> <{RDF}type> <{FOAF}Agent> .",
    f"<{RES}b> <{RDF}type> <{ONT}Person> .",
    f'<{RES}a> <{RDFS}label> "Ada"@en .',
    f'<{RES}a> <{RDFS}label> "Ada"@it .',
    f'<{RES}b> <{RDFS}label> "Bo"@en-GB .',
    f'<{RES}c> <{RDFS}label> "Cyrus" .',
    f'<{RES}a> <{ONT}Person/age> "36"^^<{XSD}integer> .',
    f'<{RES}b> <{ONT}Person/age> "36"^^<{XSD}long> .',
    f'<{RES}b> <{ONT}nick> "bobo"^^<{XSD}string> .',
    f"<{RES}a> <{ONT}knows> <{RES}b> .",
    f"<{RES}a> <{ONT}knows> <{RES}b> .",
    f"<{RES}a> <{ONT}likes> <{RES}b> .",
    f"<{RES}a> <{OWL}sameAs> <{DBR}Ada> .",
    f"<{RES}a> <{OWL}sameAs> <{EXT}1> .",
    f"<{RES}c> <{OWL}sameAs> <{EXT}3> .",
    f"<{DBR}Ada> <{ONT}knows> <{RES}c> .",
    f"<{ONT}likes> <{RDFS}subPropertyOf> <{ONT}knows> .",
    f"<{RES}b> <{ONT}address> _:x1 .",
    f"_:x1 <{RDF}type> <{ONT}Address> .",
    f'_:x1 <{RDFS}label> "home"@en .',
    f"_:x1 <{OWL}sameAs> _:x2 .",
]

SHOP_EXPECTED = {
    "concepts_by_namespace": [2, 1],
    "properties_by_namespace": [5, 4],
    "entity_count": [5],
    "blank_object_count": [2],
    "blank_subject_count": [3],
    "outgoing_links": [3],
    "incoming_links": [1],
    "labelled_entities": [3],
    "typed_literals": [3],
    "untyped_literals": [4],
    "same_as_links": [1, 1.5, 2, 4],
    "same_as_coverage": [2, 3],
    "literal_length": [3.4],
    "typed_entities": [2],
    "untyped_entities": [3],
    "triples_per_entity": [1, 3, 8],
    "predicates_per_subject": [1, 3, 6, 2.097618],
    "predicates_per_pair": [1, 1.05, 2],
    "out_degree": [1, 3, 8],
    "in_degree": [1, 1.2, 3],
    "subject_object_ratio": [0, 0.458333, 1],
    "subject_predicate_ratio": [0, 0.346154, 1],
    "predicate_object_ratio": [0.75, 0.972222, 1],
    "rare_predicates": [4],
    "types_per_subject": [1, 1.333333, 2],
    "typing_assertion_count": [3],
    "datatype_assertion_count": [7],
    "object_assertion_count": [8],
    "blank_assertion_count": [4],
}

SHOP_HISTOGRAMS = {
    "datatype_histogram": {f"{XSD}integer": 1, f"{XSD}long": 1, f"{XSD}string": 1},
    "language_histogram": {"@en": 1, "@it": 1},
    "vocabulary_usage": {
        "http://shop.example.org/resource": 20,
        "http://shop.example.org/ontology": 11,
        "http://www.w3.org/2000/01/rdf-schema": 5,
        "http://www.w3.org/1999/02/22-rdf-syntax-ns": 3,
        "http://www.w3.org/2002/07/owl": 3,
        "http://dbpedia.org/resource": 2,
        "http://geo.example.net/id": 2,
        "http://xmlns.com/foaf/0.1": 1,
    },
    "predicate_triples": {
        f"{RDFS}label": 5, f"{RDF}type": 4, f"{OWL}sameAs": 4, f"{ONT}knows": 3, f"{ONT}Person/age": 2,
        f"{ONT}address": 1, f"{ONT}likes": 1, f"{ONT}nick": 1, f"{RDFS}subPropertyOf": 1,
    },
    "predicate_subjects": {
        f"{RDFS}label": 4, f"{RDF}type": 3, f"{OWL}sameAs": 3, f"{ONT}Person/age": 2, f"{ONT}knows": 2,
        f"{ONT}address": 1, f"{ONT}likes": 1, f"{ONT}nick": 1, f"{RDFS}subPropertyOf": 1,
    },
    "predicate_objects": {
        f"{RDFS}label": 5, f"{OWL}sameAs": 4, f"{ONT}knows": 2, f"{ONT}Person/age": 1, f"{ONT}address": 1,
        f"{ONT}likes": 1, f"{ONT}nick": 1, f"{RDFS}subPropertyOf": 1,
    },
}


def shop_triples(spark, datasets=("shop",)):
    frames = []
    for d in datasets:
        lines = spark.createDataFrame([(f"{d}.nt", i + 1, v) for i, v in enumerate(SHOP)], "file string, line_no bigint, value string")
        frames.append(nt.parse_triples(lines).selectExpr(f"'{d}' AS dataset", "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def namespaces(spark, home, datasets=("shop",)):
    return spark.createDataFrame([(d, home) for d in datasets], "dataset string, home array<string>")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=0, abs_tol=5e-7)


@pytest.mark.parametrize("name", sorted(SHOP_EXPECTED))
def test_shop_graph(spark, name):
    t = shop_triples(spark)
    out = compute(name, t, namespaces(spark, ["http://shop.example.org/"])).collect()
    assert len(out) == 1
    row = out[0]
    got = [row[c] for c in BY_NAME[name].columns]
    assert all(_close(g, e) for g, e in zip(got, SHOP_EXPECTED[name])), (got, SHOP_EXPECTED[name])


@pytest.mark.parametrize("name", sorted(SHOP_HISTOGRAMS))
def test_shop_histograms(spark, name):
    t = shop_triples(spark)
    stat = BY_NAME[name]
    out = compute(name, t, namespaces(spark, ["http://shop.example.org/"])).collect()
    assert {r[stat.columns[0]]: r[stat.columns[1]] for r in out} == SHOP_HISTOGRAMS[name]


def test_no_home_namespaces(spark):
    t = shop_triples(spark)
    ns = namespaces(spark, [])
    assert [tuple(r)[1:] for r in compute("concepts_by_namespace", t, ns).collect()] == [(0, 3)]
    assert [tuple(r)[1:] for r in compute("properties_by_namespace", t, ns).collect()] == [(0, 9)]
    assert compute("outgoing_links", t, ns).collect()[0][1] == 0
    assert compute("incoming_links", t, None).collect()[0][1] == 0


def test_second_home_namespace(spark):
    t = shop_triples(spark)
    ns = namespaces(spark, ["http://shop.example.org/", "http://dbpedia.org/"])
    assert compute("outgoing_links", t, ns).collect()[0][1] == 2
    assert compute("incoming_links", t, ns).collect()[0][1] == 0


def test_wildcards_are_literal(spark):
    rows = [("d", "http://a_b.example/x", "http://p/q", "http://o%.example/y", "iri", None, None)]
    t = spark.createDataFrame(rows, "dataset string, subject string, predicate string, object string, object_kind string, datatype string, lang string")
    ns = namespaces(spark, ["a_b", "o%"], datasets=("d",))
    assert compute("outgoing_links", t, ns).collect()[0][1] == 0
    ns2 = namespaces(spark, ["a%b"], datasets=("d",))
    assert compute("outgoing_links", t, ns2).collect()[0][1] == 0
    ns3 = namespaces(spark, ["a_b"], datasets=("d",))
    assert compute("outgoing_links", t, ns3).collect()[0][1] == 1


# Term bags made up for the namespace fold, with the namespaces they must give.
FOLD_CASES = [
    (["http://h/v#x", "http://h/v#y"], {"http://h/v": 2}),
    (["http://h/o/A", "http://h/o/B", "http://h/o/A/x"], {"http://h/o": 3}),
    (["http://h/a/1", "http://h/a/b/1", "http://h/a/b/c/1"], {"http://h/a": 2}),
    (["http://h/a/1", "http://h/a/b/c/1"], {"http://h/a": 1, "http://h/a/b/c": 1}),
    (["urn:x:1", "mailto:a@b", "http://h"], {}),
    (["https://h", "https://k/x"], {"https://k": 1}),
]


@pytest.mark.parametrize("terms,expected", FOLD_CASES)
def test_vocabulary_fold(spark, terms, expected):
    # Each term is the subject of a dt_relational triple whose predicate folds away alone.
    rows = [("d", t, "urn:p", "v", "literal", None, None) for t in terms]
    t = spark.createDataFrame(rows, "dataset string, subject string, predicate string, object string, object_kind string, datatype string, lang string")
    got = {r["vocabulary"]: r["count"] for r in compute("vocabulary_usage", t).collect()}
    assert got == expected


def test_single_subject_has_no_deviation(spark):
    rows = [("d", "http://s", "http://p", "x", "literal", None, None)]
    t = spark.createDataFrame(rows, "dataset string, subject string, predicate string, object string, object_kind string, datatype string, lang string")
    r = compute("predicates_per_subject", t).collect()[0]
    assert r["min"] == 1 and r["standardDeviation"] is None


def test_datasets_do_not_share_blank_nodes(spark):
    t = shop_triples(spark, ("one", "two"))
    ns = namespaces(spark, ["http://shop.example.org/"], ("one", "two"))
    rows = profile_rows(Frames(t, ns)).collect()
    by_ds = {}
    for r in rows:
        by_ds.setdefault(r["dataset"], set()).add((r["field"], r["key"], r["measure"], round(r["value"], 9)))
    assert by_ds["one"] == by_ds["two"]


def test_kept_results_have_no_more_partitions_than_cores(spark):
    cores, shuffled = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(3 * cores))
    try:
        with Frames(shop_triples(spark), persist=True) as frames:
            results = statistic_results(frames)
            few = {f: results[f] for f in ("numEntities", "predicateTriples")}
            assert [df.rdd.getNumPartitions() <= cores for df in few.values()] == [True, True]
            assert profile_rows(frames, results=few).rdd.getNumPartitions() <= cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)


def _norm(rows, cols):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in cols)))
    return sorted(out, key=repr)


def test_profile_invariants(spark, sf001):
    from graphlens.plans.invariants import check_invariants

    t = spark.read.parquet(f"{sf001}/loaded_triples.parquet")
    reg = spark.read.parquet(f"{sf001}/datasets.parquet")
    f = Frames(t, namespaces_by_name(reg))
    rows = check_invariants(profile_rows(f), f.t).collect()
    assert rows and all(r["holds"] for r in rows)
