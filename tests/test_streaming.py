"""Streaming jobs over a landing folder: results equal the batch results, restarts add nothing."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from graphlens.plans.ingest import classify_registered
from graphlens.session import work_folder
from graphlens.streaming import jobs
from graphlens.streaming.source import LINE_SCHEMA, line_stream

T0 = dt.datetime(2026, 1, 1)

# Made-up N-Triples files for the test: statements of every kind, a repeat,
# a CRLF line, a comment, a blank line and two malformed lines.
FILE_A = [
    '<http://a.example/s1> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> <http://a.example/C> .',
    '<http://a.example/s1> <http://a.example/p> "x"@en .',
    '<http://a.example/s1> <http://a.example/p> "x"@en .',
    "# a comment",
    "",
    '<http://a.example/s2> <http://a.example/q> <http://b.example/o> .\r',
    "this is not a statement",
]
FILE_B = [
    "_:b1 <http://a.example/p> <http://a.example/s1> .",
    '<http://a.example/s1> <http://a.example/q> "1"^^<http://www.w3.org/2001/XMLSchema#integer> .',
    '<http://a.example/s3> <http://a.example/p> "unterminated .',
]
FILE_C = ['<http://c.example/s> <http://c.example/p> <http://c.example/o> .']


def _lines(spark, name, rows, day):
    return spark.createDataFrame(
        [(name, i + 1, v, T0 + dt.timedelta(days=day)) for i, v in enumerate(rows)], LINE_SCHEMA
    )


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame(
        [("d1", "one", ["in/a/"], ["http://a.example/"]), ("d2", "two", ["in/b.nt", "in/a/x.nt"], None)],
        "dataset_id string, dataset_name string, paths array<string>, home array<string>",
    )


@pytest.fixture(scope="module")
def drops(spark):
    return [
        [_lines(spark, "in/a/x.nt", FILE_A, 3), _lines(spark, "in/b.nt", FILE_B, 1)],
        [_lines(spark, "in/a/y.nt", FILE_A[:3], 0), _lines(spark, "in/c.nt", FILE_C, 2)],
    ]


def _land(landing, frames):
    for df in frames:
        df.coalesce(1).write.mode("append").parquet(landing)


def _all_lines(drops):
    out = None
    for frames in drops:
        for df in frames:
            out = df if out is None else out.unionByName(df)
    return out


def _run_with_restarts(spark, drops, start):
    root = work_folder(spark, f"stream-test-{uuid.uuid4().hex[:6]}")
    landing = f"{root}/landing"
    for frames in drops:
        _land(landing, frames)
        jobs.await_all(start(line_stream(spark, landing, files_per_trigger=1), root))
    jobs.await_all(start(line_stream(spark, landing, files_per_trigger=1), root))
    return root


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_assertion_counts_stream_equals_batch(spark, registry, drops):
    root = _run_with_restarts(
        spark, drops, lambda s, r: jobs.start_assertion_counts(s, registry, f"{r}/out", f"{r}/ckpt")
    )
    got = jobs.read_assertion_counts(spark, f"{root}/out")
    _same(got, jobs.assertion_counts(_all_lines(drops), registry))
    d1 = got.where(F.col("dataset_id") == "d1").first()
    # in/a/x.nt and in/a/y.nt: 4 + 3 statements, one rejected line, entities s1 and s2.
    assert (d1.statements, d1.rejected, d1.entities) == (7, 1, 2)
    assert d1.typing == 2 and d1.dt_relational == 4 and d1.object_relational == 1 and d1.bnode_triple == 0


def test_predicate_counts_stream_equals_batch(spark, registry, drops):
    root = _run_with_restarts(
        spark, drops, lambda s, r: jobs.start_predicate_counts(s, registry, f"{r}/out", f"{r}/ckpt")
    )
    got = jobs.read_predicate_counts(spark, f"{root}/out")
    _same(got, jobs.predicate_counts(classify_registered(_all_lines(drops), registry).triples))
    row = got.where((F.col("dataset_id") == "d2") & (F.col("predicate") == "http://a.example/p")).first()
    assert row.nTriples == 3


def test_file_counts_stream_covers_unregistered_files(spark, drops):
    root = _run_with_restarts(spark, drops, lambda s, r: jobs.start_file_counts(s, f"{r}/out", f"{r}/ckpt"))
    got = {tuple(r) for r in jobs.read_file_counts(spark, f"{root}/out").collect()}
    assert got == {("in/a/x.nt", 4, 1), ("in/a/y.nt", 3, 0), ("in/b.nt", 2, 1), ("in/c.nt", 1, 0)}


def test_ingest_stream_writes_each_file_once(spark, registry, drops):
    root = _run_with_restarts(
        spark,
        drops,
        lambda s, r: jobs.start_ingest(s, registry, f"{r}/triples", f"{r}/quarantine", f"{r}/ckpt"),
    )
    batch = classify_registered(_all_lines(drops), registry)
    triples = jobs.read_triples(spark, f"{root}/triples")
    _same(triples, batch.triples)
    assert triples.count() == 4 + 3 + 4 + 2
    _same(jobs.read_quarantine(spark, f"{root}/quarantine"), batch.quarantine)


def test_rejects_stream_holds_each_line_once(spark, registry, drops):
    root = _run_with_restarts(spark, drops, lambda s, r: jobs.start_rejects(s, registry, f"{r}/q", f"{r}/ckpt"))
    got = jobs.read_quarantine(spark, f"{root}/q")
    assert got.count() == got.select("dataset_id", "file", "line_no").distinct().count() == 3
    assert {r.value for r in got.collect()} == {"this is not a statement", FILE_B[2]}


def test_empty_landing_reads_as_empty(spark):
    root = work_folder(spark, "stream-empty")
    assert jobs.read_assertion_counts(spark, f"{root}/out").count() == 0
    assert jobs.read_predicate_counts(spark, f"{root}/out").count() == 0


def test_late_file_with_old_modification_time_still_counts(spark, registry, drops):
    import glob
    import os
    import time

    root = work_folder(spark, "stream-old-file")
    landing = f"{root}/landing"

    def start(lines):
        return jobs.start_predicate_counts(lines, registry, f"{root}/out", f"{root}/ckpt")

    _land(landing, drops[0])
    jobs.await_all(start(line_stream(spark, landing)))
    late = f"{root}/late"
    drops[1][0].coalesce(1).write.parquet(late)
    sixty_days_ago = time.time() - 60 * 24 * 3600
    for part in glob.glob(f"{late.removeprefix('file:')}/*.parquet"):
        target = os.path.join(landing.removeprefix("file:"), "late-" + os.path.basename(part))
        os.rename(part, target)
        os.utime(target, (sixty_days_ago, sixty_days_ago))
    jobs.await_all(start(line_stream(spark, landing)))
    got = jobs.read_predicate_counts(spark, f"{root}/out")
    landed = drops[0][0].unionByName(drops[0][1]).unionByName(drops[1][0])
    _same(got, jobs.predicate_counts(classify_registered(landed, registry).triples))


# Each of these keeps running totals in the state store.
TOTALS = {
    "assertions": lambda s, reg, r: jobs.start_assertion_counts(s, reg, f"{r}/out", f"{r}/ckpt"),
    "predicates": lambda s, reg, r: jobs.start_predicate_counts(s, reg, f"{r}/out", f"{r}/ckpt"),
    "files": lambda s, reg, r: jobs.start_file_counts(s, f"{r}/out", f"{r}/ckpt"),
}


@pytest.mark.parametrize("name", TOTALS)
def test_many_small_files_make_one_batch(spark, registry, name):
    root = work_folder(spark, "stream-small-files")
    rows = [(f"in/a/{i}.nt", 1, FILE_C[0], T0) for i in range(40)]
    spark.createDataFrame(rows, LINE_SCHEMA).repartition(40, "file").write.option("maxRecordsPerFile", 1).parquet(f"{root}/landing")
    queries = TOTALS[name](line_stream(spark, f"{root}/landing"), registry, root)
    jobs.await_all(queries)
    assert [sum(p.numInputRows > 0 for p in q.recentProgress) for q in queries] == [1] * len(queries)


@pytest.mark.parametrize("name", ["predicates", "files"])
def test_writing_totals_takes_few_tasks_whatever_a_shuffle_has(spark, registry, drops, name):
    root = work_folder(spark, "stream-few-tasks")
    _land(f"{root}/landing", drops[0])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        (query,) = TOTALS[name](line_stream(spark, f"{root}/landing", files_per_trigger=1), registry, root)
        jobs.await_all([query])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert tasks and max(tasks) <= spark.sparkContext.defaultParallelism


def _totals(spark, name, out):
    read = {
        "assertions": jobs.read_assertion_counts,
        "predicates": jobs.read_predicate_counts,
        "files": jobs.read_file_counts,
    }[name]
    return sorted(tuple(r) for r in read(spark, out).collect())


@pytest.mark.parametrize("name", TOTALS)
def test_replayed_batch_adds_nothing(spark, registry, drops, name):
    import glob
    import os

    root = work_folder(spark, "stream-replay")

    def run():
        jobs.await_all(TOTALS[name](line_stream(spark, f"{root}/landing", files_per_trigger=1), registry, root))
        return _totals(spark, name, f"{root}/out")

    _land(f"{root}/landing", drops[0] + drops[1])
    once = run()
    # Without its commit, the last batch counts as interrupted and runs again.
    commits = glob.glob(f"{root.removeprefix('file:')}/ckpt/*/commits/3")
    assert commits
    for commit in commits:
        os.remove(commit)
        os.remove(os.path.join(os.path.dirname(commit), ".3.crc"))
    assert run() == once
