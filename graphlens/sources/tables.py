"""Reading the input tables of a profiling run from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES = "nt_lines"
REGISTRY = "datasets"
LOADED = "loaded_triples"
SAVED = "saved_profiles"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw N-Triples lines: ``file, line_no, value, file_modified``."""
    return read_table(spark, folder, LINES)


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset registry: ``dataset_id, dataset_name, paths, home, is_calculate_statistics, registered_at``."""
    return read_table(spark, folder, REGISTRY)


def loaded_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Triples parsed elsewhere: ``dataset, subject, predicate, object, object_kind, datatype, lang``."""
    return read_table(spark, folder, LOADED)


def saved_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles stored by earlier runs: ``profile_id, dataset_id, dataset_name, statistics_position, profile_json, saved_at``."""
    return read_table(spark, folder, SAVED)
