from __future__ import annotations

import gzip

import pytest
from ntriples_reference import kind_of, parse_line
from pyspark.sql import functions as F

from graphlens.sources import ntriples as nt

S = "<http://e/s>"
P = "<http://e/p>"

# Line cases written for the test; the expected kind or object follows the W3C line structure.
LINE_CASES = [
    (f"{S} <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://e/C> .", "statement", "typing"),
    (f"{S} <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <urn:c> .", "statement", "typing"),
    (f"{S} {P} <http://e/o> .", "statement", "object_relational"),
    (f"{S} {P} <ftp://h/f> .", "statement", "object_relational"),
    (f"{S} {P} <http://e/a##b> .", "statement", "object_relational"),
    (f"{S} {P} <http://e/obj>.", "statement", "object_relational"),
    (f'{S} {P} "5"^^<http://e/int> .', "statement", "dt_relational"),
    (f'{S} {P} "abc"@en .', "statement", "dt_relational"),
    (f'{S} {P} "abc"@en-GB .', "statement", "dt_relational"),
    (f'{S} {P} "abc" .', "statement", "dt_relational"),
    (f'{S} {P} "" .', "statement", "dt_relational"),
    (f'{S} {P} "a\\nb"@en .', "statement", "dt_relational"),
    (f'{S} {P} "a\\"b"@en .', "statement", "dt_relational"),
    (f'{S} {P} "\\U0001F600"@en .', "statement", "dt_relational"),
    (f'{S} {P} "x> <http://y"@en .', "statement", "dt_relational"),
    (f"_:a {P} _:b .", "statement", "bnode_triple"),
    (f"_:a {P} <http://e/o> .", "statement", "bnode_triple"),
    (f'_:a {P} "x"@en .', "statement", "bnode_triple"),
    (f"{S} {P} _:b12 .", "statement", "bnode_triple"),
    (f"{S} <urn:p> <http://e/o> .", "statement", "object_relational"),
    (f"{S}\t{P}\t<http://e/o>\t.", "statement", "object_relational"),
    (f"{S} {P} <http://e/o> . # c", "statement", "object_relational"),
    (f"{S} {P} <http://e/o> <http://e/g> .", "rejected", None),
    (f"{S} {P} <http://e/o>@en .", "rejected", None),
    (f'{S} {P} "open .', "rejected", None),
    ("garbage", "rejected", None),
    (f'{S} {P} "bad \\q"@en .', "rejected", None),
    (f'"lit" {P} <http://e/o> .', "rejected", None),
    (f"<http://e/has space> {P} <http://e/o> .", "rejected", None),
    (f"{S} {P} <http://e/o>", "rejected", None),
    ("# c", "skipped", None),
    ("", "skipped", None),
    ("   \t", "skipped", None),
    (f"{S} {P} <http://e/o> .\r", "statement", "object_relational"),
]


def _lines(spark, values):
    rows = [("case.nt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


def test_line_cases(spark):
    parsed = nt.parse_lines(_lines(spark, [c[0] for c in LINE_CASES])).orderBy("line_no").collect()
    for (value, status, kind), row in zip(LINE_CASES, parsed):
        assert row["status"] == status, value
        assert row["kind"] == kind, value


def test_decoded_terms(spark):
    values = [
        f'{S} {P} "a\\nb"@en .',
        f'{S} {P} "\\U0001F600"@en .',
        f'{S} {P} "caf\\u00E9" .',
        f"{S} {P} <http://e/a##b> .",
        f"{S} {P} <http://e/obj>.",
        f'{S} {P} "" .',
        f'{S} {P} "x> <http://y"@EN .',
        f"{S} {P} _:b12 .",
    ]
    rows = nt.parse_triples(_lines(spark, values)).orderBy("line_no").collect()
    assert rows[0]["object"] == "a\nb" and rows[0]["lang"] == "en"
    assert rows[1]["object"] == "\U0001F600"
    assert rows[2]["object"] == "café" and rows[2]["lang"] is None and rows[2]["datatype"] is None
    assert rows[3]["object"] == "http://e/a##b"
    assert rows[4]["object"] == "http://e/obj"
    assert rows[5]["object"] == "" and rows[5]["object_kind"] == "literal"
    assert rows[6]["object"] == "x> <http://y" and rows[6]["lang"] == "EN"
    assert rows[7]["object"] == "_:b12" and rows[7]["object_kind"] == "bnode"


def test_long_literal(spark):
    text = "ab\\n" * 50000
    rows = nt.parse_triples(_lines(spark, [f'{S} {P} "{text}"@en .'])).collect()
    assert len(rows) == 1
    assert rows[0]["object"] == "ab\n" * 50000


def _compare_with_reference(spark, folder):
    lines = spark.read.parquet(f"{folder}/nt_lines.parquet")
    got = {
        (r["file"], r["line_no"]): r
        for r in nt.parse_lines(lines).select("file", "line_no", "status", *nt.TRIPLE_COLUMNS, "literal_raw", "kind").collect()
    }
    for r in lines.collect():
        status, triple = parse_line(r["value"])
        g = got[(r["file"], r["line_no"])]
        assert g["status"] == status, r["value"][:200]
        if triple:
            s, p, o, ok, dt, lang, raw = triple
            assert (g["subject"], g["predicate"], g["object"], g["object_kind"], g["datatype"], g["lang"]) == (
                s, p, o, ok, dt, lang
            ), r["value"][:200]
            assert g["literal_raw"] == raw
            assert g["kind"] == kind_of(s, p, ok)


def test_matches_reference_parser(spark, sf001):
    _compare_with_reference(spark, sf001)


def test_matches_reference_parser_odd(spark, odd):
    _compare_with_reference(spark, odd)


def test_rejects_and_report_consistent(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/nt_lines.parquet")
    report = {r["file"]: r for r in nt.file_report(lines).collect()}
    rejected = nt.rejected_lines(lines).groupBy("file").count().collect()
    for r in rejected:
        assert report[r["file"]]["rejected"] == r["count"]
    for r in report.values():
        assert r["lines"] == r["skipped"] + r["statements"] + r["rejected"]
        assert 0 <= r["repeated"] <= r["statements"]


def test_gzip_and_crlf_files(spark, tmp_path):
    plain = tmp_path / "a.nt"
    plain.write_bytes(f"{S} {P} <http://e/o> .\r\n# c\r\n".encode())
    with gzip.open(tmp_path / "b.nt.gz", "wb") as fh:
        fh.write(f'{S} {P} "x"@en .\n'.encode())
    odd_name = tmp_path / "in" / "a b+c%20.nt"
    odd_name.parent.mkdir()
    odd_name.write_bytes(f'# one\rline\n{S} {P} "y" .'.encode())
    lines = nt.scan_files(spark, str(tmp_path))
    assert lines.count() == 5
    triples = nt.parse_triples(lines).collect()
    assert sorted(t["object"] for t in triples) == ["http://e/o", "x", "y"]
    assert {t["file"] for t in triples} == {"a.nt", "b.nt", "in/a b+c%20.nt"}


def test_lines_of_a_compressed_file_reach_many_tasks(spark, tmp_path):
    with gzip.open(tmp_path / "a.nt.gz", "wb") as fh:
        fh.write("".join(f'{S} {P} "{i}" .\n' for i in range(1000)).encode())
    lines = nt.scan_files(spark, str(tmp_path))
    shares = lines.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 1000
    assert max(r["count"] for r in shares) < 500


@pytest.mark.parametrize("value", ['"a\\u12"', '"\\UFFFFFFFF"', '"\\uD800"'])
def test_bad_code_escapes_rejected(spark, value):
    rows = nt.parse_lines(_lines(spark, [f"{S} {P} {value} ."])).collect()
    assert rows[0]["status"] == "rejected"
