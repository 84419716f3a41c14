"""Profiling N-Triples datasets from the registry: one, many, or only those still pending.

Lines are parsed once, then assigned to every registry row that covers their
file; statistics are grouped by ``dataset_id``, so a name registered under two
ids is profiled twice and blank nodes are never shared between datasets.
The parsed lines are persisted (memory, then local disk) because the
profile reads the triples for several frames, the quarantine reads the
rejected lines, and the sinks read the results again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.operators.frames import Frames
from graphlens.plans.export import write_profiles_json, write_statistics_csv
from graphlens.plans.ingest import write_partitioned
from graphlens.plans.profile import profile_rows, profile_struct, statistic_results
from graphlens.sources import ntriples as nt
from graphlens.sources.registry import assign_lines, default_name, in_paths, namespaces_by_id, path_entries
from graphlens.session import has_files, materialized

MANY_COLUMNS = ("dataset_id", "dataset", "field", "key", "measure", "value")


@dataclass
class RegisteredTriples:
    """Triples keyed by ``dataset`` (the registry row id) and the rejected lines of those rows."""

    triples: DataFrame
    rejects: DataFrame
    cached: list[DataFrame]


def registered_triples(lines: DataFrame, registry: DataFrame, persist: bool = False) -> RegisteredTriples:
    """Statements and rejected lines of the registry rows' files.

    With ``persist``, every line is parsed once: the statements and rejected
    lines (blank and comment lines dropped, rejected text kept only on its own
    rows) are cached together, and both the triples and the quarantine read
    that cache.
    """
    parsed = nt.parse_lines(lines.select("file", "line_no", "value"))
    assigned = assign_lines(parsed, registry)
    if persist:
        assigned = (
            assigned.where(F.col("status") != nt.STATUS_SKIPPED)
            .select(
                "dataset_id",
                "file",
                "line_no",
                "status",
                F.when(F.col("status") == nt.STATUS_REJECTED, F.col("line")).alias("line"),
                *nt.TRIPLE_COLUMNS,
                "kind",
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
    triples = nt.statements(assigned).select(
        F.col("dataset_id").alias("dataset"), *nt.TRIPLE_COLUMNS, "kind"
    )
    rejects = nt.rejects(assigned).select("dataset_id", "file", "line_no", F.col("line").alias("value"))
    return RegisteredTriples(triples, rejects, [assigned] if persist else [])


def file_datasets(registry: DataFrame) -> DataFrame:
    """Registry rows with paths: ``dataset_id, dataset`` (the stored or default name)."""
    return registry.where(F.col("paths").isNotNull()).select(
        "dataset_id", F.coalesce(F.col("dataset_name"), default_name(F.col("paths"))).alias("dataset")
    )


@dataclass
class ManyProfiles:
    rows: DataFrame
    nested: DataFrame
    frames: Frames
    rejects: DataFrame
    results: dict
    keys: DataFrame


def profile_registered(lines: DataFrame, registry: DataFrame, persist: bool = True) -> ManyProfiles:
    """Profiles of every registry row with paths, keyed by ``dataset_id``; leave its ``frames`` to release the caches."""
    rows_reg = registry.where(F.col("paths").isNotNull())
    reg = registered_triples(lines, rows_reg, persist=persist)
    frames = Frames(reg.triples, namespaces_by_id(rows_reg), persist=persist, triples_cached=persist)
    frames.cached += reg.cached
    keys = rows_reg.select(F.col("dataset_id").alias("dataset"))
    names = file_datasets(rows_reg)
    results = statistic_results(frames, keys)
    long = profile_rows(frames, keys, results).withColumnRenamed("dataset", "dataset_id")
    rows = long.join(names, "dataset_id", "inner").select(*MANY_COLUMNS)
    nested = profile_struct(frames, keys, results).withColumnRenamed("dataset", "dataset_id")
    return ManyProfiles(rows, nested, frames, reg.rejects, results, keys)


def write_many_outputs(p: ManyProfiles, out: str) -> dict[str, str]:
    """Quarantine, JSON profiles and statistic CSVs of a registered run, all partitioned by ``dataset_id``."""
    paths = {
        "rejects": f"{out}/rejects",
        "profiles": f"{out}/profiles",
        "statistics": f"{out}/statistics",
    }
    write_partitioned(p.rejects, paths["rejects"], p.keys.withColumnRenamed("dataset", "dataset_id"))
    write_profiles_json(p.nested, paths["profiles"], key="dataset_id")
    results = {f: df.withColumnRenamed("dataset", "dataset_id") for f, df in p.results.items()}
    names = [row[0] for row in p.keys.collect()]
    write_statistics_csv(results, paths["statistics"], names, key="dataset_id")
    return paths


def profile_many(lines: DataFrame, registry: DataFrame, out: str | None = None) -> DataFrame:
    """Every file-based registry row profiled in one job: ``dataset_id, dataset, field, key, measure, value``.

    With ``out`` set, rejected lines, one JSON profile per dataset and the
    per-dataset statistic CSVs are written under it first.
    """
    p = profile_registered(lines, registry)
    with p.frames:
        if out:
            write_many_outputs(p, out)
        return materialized(p.rows, "profile-rows")


def stored_ids(spark: SparkSession, store: str) -> DataFrame:
    """``dataset_id`` of the profiles already in a JSON profile store."""
    if not has_files(spark, store):
        return spark.createDataFrame([], "dataset_id string")
    return spark.read.schema("dataset_id string").json(store).select("dataset_id").distinct()


def pending_rows(registry: DataFrame, saved: DataFrame, already: DataFrame) -> DataFrame:
    """Registry rows with paths, not flagged done, without a saved profile and not yet in the store."""
    rows = registry.where(F.col("paths").isNotNull() & ~F.coalesce(F.col("is_calculate_statistics"), F.lit(False)))
    rows = rows.join(saved.select("dataset_id").distinct(), "dataset_id", "left_anti")
    return rows.join(already, "dataset_id", "left_anti")


def profile_pending(
    lines: DataFrame,
    registry: DataFrame,
    saved: DataFrame,
    store: str,
    registry_out: str,
) -> DataFrame:
    """Profile only pending datasets, store their JSON profiles, then record them as done.

    Profiles go to ``store`` first (one folder per ``dataset_id``); only then
    is the registry rewritten to ``registry_out`` with the flag set for every
    dataset found in the store. A rerun after a stop skips what the store
    already holds, and a second complete run profiles nothing.
    """
    spark = lines.sparkSession
    pending = pending_rows(registry, saved, stored_ids(spark, store)).persist()
    if pending.isEmpty():
        pending.unpersist()
        record_done(registry, store, registry_out)
        return spark.createDataFrame(
            [], "dataset_id string, dataset string, field string, key string, measure string, value double"
        )
    paths = [row.entry for row in path_entries(pending).collect()]
    p = profile_registered(in_paths(lines, paths), pending)
    with p.frames:
        write_profiles_json(p.nested, store, key="dataset_id")
        record_done(registry, store, registry_out)
        rows = materialized(p.rows, "profile-rows")
    pending.unpersist()
    return rows


def record_done(registry: DataFrame, store: str, registry_out: str) -> None:
    """Write the registry with the flag set for every dataset whose profile is in the store."""
    done = stored_ids(registry.sparkSession, store).withColumn("_done", F.lit(True))
    flagged = registry.join(done, "dataset_id", "left").withColumn(
        "is_calculate_statistics", F.coalesce(F.col("_done"), F.col("is_calculate_statistics"))
    ).drop("_done")
    flagged.write.mode("overwrite").parquet(registry_out)


def profile_dataset(lines: DataFrame, paths: list[str], home: list[str] | None, out: str | None = None) -> DataFrame:
    """One dataset given by its paths and home namespaces: ``field, key, measure, value``.

    The dataset's files are pooled, so a blank label shared by two files is one node.
    With ``out`` set, the quarantine, the statistic CSVs and the JSON profile are written under it.
    """
    spark = lines.sparkSession
    reg = spark.createDataFrame(
        [("dataset", "dataset", list(paths), list(home) if home is not None else None)],
        "dataset_id string, dataset_name string, paths array<string>, home array<string>",
    )
    return profile_many(in_paths(lines, paths), reg, out).select("field", "key", "measure", "value")
