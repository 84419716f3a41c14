"""Profiles of registered datasets against values worked out by hand for a small graph."""

from __future__ import annotations

import pytest
from test_statistics import SHOP, SHOP_EXPECTED, SHOP_HISTOGRAMS

from graphlens.operators.statistics import BY_NAME
from graphlens.plans.many import profile_dataset, profile_many, profile_pending
from graphlens.session import has_files

HOME = ["http://shop.example.org/"]


def _tables(spark):
    rows = [("shop/a.nt", i, v) for i, v in enumerate(SHOP[:9])] + [("shop/b.nt", i, v) for i, v in enumerate(SHOP[9:])]
    rows += [("shop/b.nt", 99, "no statement"), ("shop/b.nt", 100, "# a remark"), ("other.nt", 1, "<ex:a> <ex:p> <ex:b> .")]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    registry = [("1", "shop", ["shop/"], HOME, None), ("2", None, ["other.nt"], None, False), ("3", "done", ["shop/a.nt"], HOME, True), ("4", "loaded", None, HOME, False)]
    return lines, spark.createDataFrame(registry, "dataset_id string, dataset_name string, paths array<string>, home array<string>, is_calculate_statistics boolean")


def _is_shop(rows):
    found = {(r.field, r.key, r.measure): r.value for r in rows}
    for name, values in SHOP_EXPECTED.items():
        stat = BY_NAME[name]
        assert [found[stat.field, "", c] for c in stat.columns] == pytest.approx(values, abs=1e-6), name
    for name, counts in SHOP_HISTOGRAMS.items():
        stat = BY_NAME[name]
        assert {k: v for (f, k, _), v in found.items() if f == stat.field} == counts, name


def test_profiles_have_known_values_and_leave_no_cache(spark, tmp_path):
    lines, registry = _tables(spark)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = profile_many(lines, registry, str(tmp_path)).collect()
    _is_shop([r for r in rows if r.dataset_id == "1"])
    assert {(r.dataset_id, r.dataset) for r in rows} == {("1", "shop"), ("2", "other"), ("3", "done")}
    rejected = spark.read.parquet(f"{tmp_path}/rejects").where("file IS NOT NULL").collect()
    assert [(str(r.dataset_id), r.value) for r in rejected] == [("1", "no statement")]
    _is_shop(profile_dataset(lines, ["shop/"], HOME).collect())
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_pending_datasets_are_profiled_once(spark, tmp_path):
    lines, registry = _tables(spark)
    saved = spark.createDataFrame([], "dataset_id string")
    run = lambda: profile_pending(lines, registry, saved, f"{tmp_path}/store", f"{tmp_path}/registry").collect()
    first = run()
    assert {r.dataset_id for r in first} == {"1", "2"}
    _is_shop([r for r in first if r.dataset_id == "1"])
    assert has_files(spark, f"{tmp_path}/store") and run() == []
    done = spark.read.parquet(f"{tmp_path}/registry").where("is_calculate_statistics").collect()
    assert {r.dataset_id for r in done} == {"1", "2", "3"}
