"""Profile assembly: all 35 statistics of each dataset as long rows or one nested row.

Long rows (``dataset, field, key, measure, value``) are built directly from
the statistic frames, so no dataset's histograms are ever gathered into one
row. The nested profile (one row per dataset, one column per statistic) is
only built for the JSON sink, where that shape is the format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphlens.operators.frames import Frames
from graphlens.operators.statistics import BY_FIELD, HISTOGRAM, PAIR, SCALAR, STATISTICS, SUMMARY, Statistic

LONG_COLUMNS = ("dataset", "field", "key", "measure", "value")


def _spark_type(name: str) -> T.DataType:
    return {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}[name]


def statistic_schema(stat: Statistic) -> T.DataType:
    """The Spark type of a statistic inside the nested profile."""
    types = stat.types
    if stat.shape == SCALAR:
        return _spark_type(types[stat.columns[0]])
    fields = [T.StructField(c, _spark_type(types[c]), True) for c in stat.columns]
    if stat.shape == HISTOGRAM:
        return T.ArrayType(T.StructType(fields), True)
    return T.StructType(fields)


def profile_schema(key: str = "dataset") -> T.StructType:
    """Schema of the nested profile: the key column, then one field per statistic."""
    return T.StructType(
        [T.StructField(key, T.StringType(), True)]
        + [T.StructField(s.field, statistic_schema(s), True) for s in STATISTICS]
    )


def _typed(stat: Statistic, df: DataFrame) -> DataFrame:
    return df.select("dataset", *[F.col(c).cast(t).alias(c) for c, t in stat.types.items()])


def _with_keys(stat: Statistic, df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Left-join a one-row-per-dataset result to the key list; count columns become 0."""
    if keys is None:
        return df
    joined = keys.join(df, "dataset", "left")
    return joined.select(
        "dataset",
        *[
            (F.coalesce(F.col(c), F.lit(0).cast(t)) if c in stat.counts else F.col(c)).alias(c)
            for c, t in stat.types.items()
        ],
    )


def statistic_rows(stat: Statistic, df: DataFrame) -> DataFrame:
    """Long rows of one statistic's result; null values give no row."""
    if stat.shape == HISTOGRAM:
        count = stat.columns[1]
        out = df.select(
            "dataset",
            F.lit(stat.field).alias("field"),
            F.col(stat.key).cast("string").alias("key"),
            F.lit(count).alias("measure"),
            F.col(count).cast("double").alias("value"),
        )
    else:
        pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in stat.columns])
        out = df.select("dataset", F.lit(stat.field).alias("field"), F.lit("").alias("key"), F.inline(pairs))
    return out.where(F.col("value").isNotNull())


def statistic_results(frames: Frames, keys: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every statistic's typed result, one-row statistics left-joined to ``keys`` when given.

    When the frames persist, so do the results: they are small (a row per
    dataset, or per histogram key), and the long rows, the nested profile and
    the CSV tables all read them, so each is aggregated once per run. Spark
    keeps every shuffle partition of a persisted frame, even an empty one, and
    each reader would start a task for it: one partition for each core is enough.
    """
    out = {}
    for stat in STATISTICS:
        df = _typed(stat, stat.compute(frames))
        if stat.shape != HISTOGRAM:
            df = _with_keys(stat, df, keys)
        out[stat.field] = frames.shared(df.coalesce(frames.spark.sparkContext.defaultParallelism) if frames.persist else df)
    return out


def profile_rows(frames: Frames, keys: DataFrame | None = None, results: dict | None = None) -> DataFrame:
    """``dataset, field, key, measure, value`` for all 35 statistics.

    Every task over them all reports metrics of 35 plans to the driver, so
    they get no more tasks together than a shuffle has partitions, and only
    one for each core when their results are persisted.
    """
    results = results if results is not None else statistic_results(frames, keys)
    parts = [statistic_rows(BY_FIELD[f], df) for f, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    shuffled = int(frames.spark.conf.get("spark.sql.shuffle.partitions"))
    return out.coalesce(frames.spark.sparkContext.defaultParallelism if frames.persist else shuffled)


def _histogram_array(stat: Statistic, df: DataFrame) -> DataFrame:
    key, count = stat.columns
    entries = df.select(
        "dataset", F.struct((-F.col(count)).alias("neg"), F.col(key).alias(key), F.col(count).alias(count)).alias("e")
    )
    sorted_entries = F.sort_array(F.collect_list("e"))
    return entries.groupBy("dataset").agg(
        F.transform(sorted_entries, lambda e: F.struct(e[key].alias(key), e[count].alias(count))).alias(stat.field)
    )


def profile_struct(frames: Frames, keys: DataFrame | None = None, results: dict | None = None) -> DataFrame:
    """One nested row per dataset: scalars as numbers, pairs and summaries as structs,
    histograms as arrays sorted by count descending, then key (``[]`` when empty)."""
    base = keys if keys is not None else frames.datasets
    results = results if results is not None else statistic_results(frames, keys)
    out = base.select("dataset")
    for stat in STATISTICS:
        df = results[stat.field]
        if stat.shape == HISTOGRAM:
            part = _histogram_array(stat, df)
            out = out.join(part, "dataset", "left").withColumn(
                stat.field, F.coalesce(F.col(stat.field), F.array().cast(statistic_schema(stat)))
            )
        elif stat.shape == SCALAR:
            out = out.join(df.select("dataset", F.col(stat.columns[0]).alias(stat.field)), "dataset", "left")
        else:
            out = out.join(df.select("dataset", F.struct(*stat.columns).alias(stat.field)), "dataset", "left")
    return out.select("dataset", *[s.field for s in STATISTICS])


def _flat_entries(stat: Statistic) -> Column:
    c = F.col(stat.field)
    if stat.shape == HISTOGRAM:
        key, count = stat.columns
        return F.transform(
            F.coalesce(c, F.array().cast(statistic_schema(stat))),
            lambda e: F.struct(
                F.lit(stat.field).alias("field"),
                e[key].cast("string").alias("key"),
                F.lit(count).alias("measure"),
                e[count].cast("double").alias("value"),
            ),
        )
    if stat.shape == SCALAR:
        members = [(stat.columns[0], c)]
    else:
        members = [(m, c[m]) for m in stat.columns]
    return F.array(
        *[
            F.struct(
                F.lit(stat.field).alias("field"),
                F.lit("").alias("key"),
                F.lit(m).alias("measure"),
                v.cast("double").alias("value"),
            )
            for m, v in members
        ]
    )


def flatten_profile(nested: DataFrame, key: str = "dataset") -> DataFrame:
    """Long rows of nested profiles; null values give no row."""
    entries = F.concat(*[_flat_entries(s) for s in STATISTICS])
    return (
        nested.select(F.col(key).alias("dataset"), F.inline(entries))
        .where(F.col("value").isNotNull())
        .select(*LONG_COLUMNS)
    )


SHAPES = {SCALAR: "scalar", PAIR: "pair", SUMMARY: "summary", HISTOGRAM: "histogram"}
