"""Sinks and scans for profiles and statistic tables.

Profiles are written as JSON partitioned by dataset, statistics as
semicolon-separated CSV with a header, one folder per profile field and one
sub-folder per dataset. Both writers use dynamic partition overwrite, so a
rerun replaces only the datasets it writes and leaves the others in place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.operators.statistics import BY_FIELD, HISTOGRAM, STATISTICS, Statistic
from graphlens.plans.profile import flatten_profile, profile_schema, statistic_rows
from graphlens.session import has_files

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_profiles_json(nested: DataFrame, path: str, key: str = "dataset") -> None:
    """One JSON object per dataset under ``<path>/<key>=<value>/``; other datasets' folders are kept."""
    (
        nested.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .json(path)
    )


def read_profiles_json(spark: SparkSession, path: str, key: str = "dataset") -> DataFrame:
    """Stored JSON profiles read with the full profile schema; absent fields read as null."""
    schema = profile_schema(key)
    if not has_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def profiles_json_rows(spark: SparkSession, path: str, key: str = "dataset") -> DataFrame:
    """Stored JSON profiles as long rows."""
    return flatten_profile(read_profiles_json(spark, path, key), key)


def _csv_schema(stat: Statistic, key: str) -> T.StructType:
    types = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}
    return T.StructType(
        [T.StructField(c, types[t], True) for c, t in stat.types.items()] + [T.StructField(key, T.StringType(), True)]
    )


def write_statistic_csv(stat: Statistic, result: DataFrame, path: str, key: str = "dataset") -> None:
    """One statistic as ``;`` CSV with a header under ``<path>/<field>/<key>=<value>/``."""
    (
        result.select(*stat.columns, key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(key)
        .csv(f"{path.rstrip('/')}/{stat.field}")
    )


# How many statistic tables are written at the same time.
CONCURRENT_WRITES = 8


def write_empty_csv(stat: Statistic, result: DataFrame, path: str, key: str, names: list[str]) -> None:
    """A file with only the header for each named dataset that the result has no row of."""
    spark = result.sparkSession
    utils = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    header = spark.createDataFrame([], T.StructType(_csv_schema(stat, key).fields[:-1]))
    found = {row[0] for row in result.where(F.col(key).isin(names)).select(key).distinct().collect()}
    for name in names:
        if name not in found:
            folder = f"{path.rstrip('/')}/{stat.field}/{utils.getPartitionPathString(key, name)}"
            header.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def write_statistics_csv(results: dict[str, DataFrame], path: str, names: list[str], key: str = "dataset") -> None:
    """Every statistic of ``results`` (field -> typed result) as its own CSV folder for each named dataset.

    The tables are independent, so their write jobs are submitted from a few
    threads at once and run side by side on the cluster.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [pool.submit(write_statistic_csv, BY_FIELD[f], df, path, key) for f, df in results.items()]
        for fut in futures:
            fut.result()
        # Only histograms can lack a dataset; every other statistic has a row for each.
        empty = {f: df for f, df in results.items() if BY_FIELD[f].shape == HISTOGRAM}
        futures = [pool.submit(write_empty_csv, BY_FIELD[f], df, path, key, names) for f, df in empty.items()]
        for fut in futures:
            fut.result()


def read_statistic_csv(spark: SparkSession, stat: Statistic, path: str, key: str = "dataset") -> DataFrame:
    """A stored statistic with typed columns; a missing or empty folder gives no rows."""
    folder = f"{path.rstrip('/')}/{stat.field}"
    schema = _csv_schema(stat, key)
    if not has_files(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder)


def statistics_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """All stored statistic CSVs under ``path`` as long rows."""
    parts = [statistic_rows(s, read_statistic_csv(spark, s, path)) for s in STATISTICS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def statistics_csv_row_counts(spark: SparkSession, path: str, datasets: DataFrame) -> DataFrame:
    """``dataset, field, n_rows``: data rows stored per dataset and statistic (0 when none)."""
    counts = None
    for s in STATISTICS:
        c = read_statistic_csv(spark, s, path).groupBy("dataset").agg(F.count(F.lit(1)).alias("n_rows"))
        c = c.select("dataset", F.lit(s.field).alias("field"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    grid = datasets.select("dataset", F.explode(F.array(*[F.lit(s.field) for s in STATISTICS])).alias("field"))
    return grid.join(counts, ["dataset", "field"], "left").select(
        "dataset", "field", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
