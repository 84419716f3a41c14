"""Profiles that are kept current from newly arrived files, without reading the old ones again.

A store folder holds the parsed statements, the names of the files they came from and the profiles of every run.
Exact distinct counts need to know what was seen before, so the statements stay, as columns and by dataset; raw
text is never read or parsed twice. A run counts only once its line in the log is written, so one that stops
halfway leaves nothing behind that a later run would read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.operators.frames import Frames
from graphlens.plans.ingest import parse_registered
from graphlens.plans.profile import profile_rows, statistic_results
from graphlens.session import has_files
from graphlens.sources import ntriples as nt
from graphlens.sources.registry import namespaces_by_id

ROW = ("dataset_id", "field", "key", "measure")
PROFILES = ", ".join(f"{c} string" for c in ROW) + ", value double, run string"
STATEMENTS = ", ".join(f"{c} string" for c in (*nt.TRIPLE_COLUMNS, "kind", "run", "dataset_id"))


def _runs(spark: SparkSession, store: str) -> list[str]:
    """The finished runs, oldest first; one name for each delivery of files."""
    if not has_files(spark, f"{store}/log"):
        return []
    return [row.run for row in spark.read.schema("number bigint, run string").parquet(f"{store}/log").orderBy("number").collect()]


def _read(spark: SparkSession, path: str, schema: str, runs: list[str]) -> DataFrame:
    """A table of the store, only the folders of the given runs."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("run").isin(runs))


def stored_profiles(spark: SparkSession, store: str) -> DataFrame:
    """``dataset_id, field, key, measure, value`` as of the last finished run."""
    return _read(spark, f"{store}/profiles", PROFILES, _runs(spark, store)[-1:]).drop("run")


def update_profiles(lines: DataFrame, registry: DataFrame, store: str) -> DataFrame:
    """Add newly arrived files to the profiles in ``store``; return each value ``before`` and ``after``.

    ``lines(file, line_no, value)`` holds the new files. Files that the store knows are left out, so a repeated run
    changes nothing. Only datasets that got statements, or have no profile yet, are profiled; the others keep
    theirs. A value that is missing before or after is null. Lines belong to the datasets that covered their file
    when it arrived.
    """
    spark = lines.sparkSession
    runs = _runs(spark, store)
    run = uuid.uuid4().hex
    before = stored_profiles(spark, store)
    fresh = lines.join(_read(spark, f"{store}/files", "file string, run string", runs), "file", "left_anti")
    fresh.select("file").distinct().write.parquet(f"{store}/files/run={run}")
    arrived = nt.statements(parse_registered(fresh, registry)).select("dataset_id", *nt.TRIPLE_COLUMNS, "kind")
    arrived.write.partitionBy("dataset_id").parquet(f"{store}/statements/run={run}")

    registered = registry.where(F.col("paths").isNotNull())
    new = registered.join(before, "dataset_id", "left_anti").select("dataset_id")
    got = _read(spark, f"{store}/statements", STATEMENTS, [run]).select("dataset_id")
    # At most one id for each registered dataset; as plain values they choose the folders to read.
    touched = [row.dataset_id for row in new.unionByName(got).distinct().collect()]
    kept = before.where(~F.col("dataset_id").isin(touched)) if touched else before
    statements = _read(spark, f"{store}/statements", STATEMENTS, [*runs, run]).where(F.col("dataset_id").isin(touched))
    keys = registered.where(F.col("dataset_id").isin(touched)).select(F.col("dataset_id").alias("dataset"))
    with Frames(statements.withColumnRenamed("dataset_id", "dataset").drop("run"), namespaces_by_id(registered), persist=True) as frames:
        rows = profile_rows(frames, keys, statistic_results(frames, keys)).withColumnRenamed("dataset", "dataset_id")
        kept.unionByName(rows).write.parquet(f"{store}/profiles/run={run}")
    spark.range(1).select(F.lit(len(runs)).cast("bigint").alias("number"), F.lit(run).alias("run")).write.mode("append").parquet(f"{store}/log")

    after = stored_profiles(spark, store).withColumnRenamed("value", "after")
    return before.withColumnRenamed("value", "before").join(after, [*ROW], "full").select(*ROW, "before", "after")
