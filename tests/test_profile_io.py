"""Profile sinks and scans: JSON and CSV round trips, pending-only runs that resume."""

from __future__ import annotations

from pyspark.sql import functions as F

from graphlens import jobs
from graphlens.plans import many
from graphlens.session import work_folder
from graphlens.sources import tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_export_reads_back_the_profile(spark, sf0001):
    rows = jobs.profile_from_triples(spark, sf0001)
    _same(jobs.profile_json_export(spark, sf0001), rows)


def test_csv_scan_reads_back_every_statistic(spark, sf0001):
    rows = jobs.profile_from_triples(spark, sf0001)
    _same(jobs.statistic_csv_scan(spark, sf0001).select(*rows.columns), rows)


def test_pending_run_resumes_and_then_does_nothing(spark, odd):
    lines, registry, saved = tables.lines(spark, odd), tables.registry(spark, odd), tables.saved_profiles(spark, odd)
    out = work_folder(spark, "pending-test")
    first = many.profile_pending(lines, registry, saved, f"{out}/store", f"{out}/datasets")
    done = {r.dataset_id for r in first.select("dataset_id").distinct().collect()}
    assert done
    flagged = spark.read.parquet(f"{out}/datasets").where(F.col("dataset_id").isin(*done))
    assert flagged.where(~F.col("is_calculate_statistics")).count() == 0
    again = many.profile_pending(lines, registry, saved, f"{out}/store", f"{out}/datasets-2")
    assert again.count() == 0
