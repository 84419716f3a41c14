"""Batch ingest: registered N-Triples lines into a classified triples table and a quarantine.

Each line is parsed once, then assigned to the registry rows that cover its
file through a broadcast equi-join, so the whole ingest is one map-only
stage. Both tables are written partitioned by ``dataset_id`` with dynamic
partition overwrite: a rerun replaces the datasets it ingests and keeps the
others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.sources import ntriples as nt
from graphlens.sources.registry import assign_lines

INGEST_COLUMNS = ("dataset_id", "file", "line_no", *nt.TRIPLE_COLUMNS, "kind")
QUARANTINE_COLUMNS = ("dataset_id", "file", "line_no", "value")


@dataclass
class Ingested:
    triples: DataFrame
    quarantine: DataFrame


def parse_registered(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every parsed line of a registered file, once per registry row that covers it, with ``dataset_id``.

    Works on batch and streaming lines alike: the registry side is static and small.
    """
    parsed = nt.parse_lines(lines.select("file", "line_no", "value"))
    return assign_lines(parsed, registry.where(F.col("paths").isNotNull()))


def classify_registered(lines: DataFrame, registry: DataFrame) -> Ingested:
    """Classified statements and rejected lines of every registered file, tagged with ``dataset_id``."""
    assigned = parse_registered(lines, registry)
    triples = nt.statements(assigned).select(*INGEST_COLUMNS)
    quarantine = nt.rejects(assigned).select("dataset_id", "file", "line_no", F.col("line").alias("value"))
    return Ingested(triples, quarantine)


TRIPLES_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in INGEST_COLUMNS)
QUARANTINE_SCHEMA = "dataset_id string, file string, line_no bigint, value string"


def write_partitioned(df: DataFrame, path: str, datasets: DataFrame) -> None:
    """Replace the partitions of all ``datasets(dataset_id)``, also of those that have no row now.

    Each gets a row that has only its id, because Spark leaves partitions alone that get no row.
    """
    marks = datasets.select("dataset_id").distinct()
    (
        df.unionByName(marks, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_id")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by ``write_partitioned``; ids stay strings, whatever they look like."""
    return spark.read.schema(schema).parquet(path).where(F.col("file").isNotNull())


def ingest(lines: DataFrame, registry: DataFrame, triples_path: str, quarantine_path: str) -> Ingested:
    """Write both tables and return them as read back from storage.

    Lines are parsed once: the statements and rejected lines are cached
    (memory, then local disk) for the two writes and released afterwards.
    """
    spark = lines.sparkSession
    registered = registry.where(F.col("paths").isNotNull())
    kept = (
        parse_registered(lines, registry)
        .where(F.col("status") != nt.STATUS_SKIPPED)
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
    try:
        write_partitioned(nt.statements(kept).select(*INGEST_COLUMNS), triples_path, registered)
        write_partitioned(
            nt.rejects(kept).select("dataset_id", "file", "line_no", F.col("line").alias("value")),
            quarantine_path,
            registered,
        )
    finally:
        kept.unpersist()
    return Ingested(
        read_partitioned(spark, triples_path, TRIPLES_SCHEMA).select(*INGEST_COLUMNS),
        read_partitioned(spark, quarantine_path, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS),
    )
