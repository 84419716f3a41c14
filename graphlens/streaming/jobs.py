"""Streaming jobs: ingest, quarantine, triples per predicate and per-dataset assertion counts.

Every ``start_*`` function takes a stream of lines (see ``source.line_stream``)
and the static registry, starts one or more streaming queries and returns
them; the caller waits on them. ``available_now=True`` processes everything
that has landed and stops, which is how a scheduled run or a restart catches
up; ``available_now=False`` keeps polling every ``interval``.

Two kinds of sinks keep restarts exact:

* appended tables (triples, quarantine) use Spark's file sink, whose commit
  log lists the files of every finished micro-batch, so a batch that is
  replayed after a crash never adds rows twice;
* running counts are tables of totals. Each micro-batch adds its own counts to
  the totals that the batch before it stored, which stay until the batch after
  it, so a replayed batch writes the same numbers.

The ``read_*`` functions read the outputs back as batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphlens.functions.terms import is_blank
from graphlens.plans.ingest import INGEST_COLUMNS, QUARANTINE_COLUMNS, classify_registered, parse_registered
from graphlens.session import has_files
from graphlens.sources import ntriples as nt
from graphlens.vocab import KINDS

ASSERTION_COUNT_SCHEMA = (
    "dataset_id string, statements bigint, rejected bigint, typing bigint, dt_relational bigint, "
    "object_relational bigint, bnode_triple bigint, entities bigint"
)
LINE_COUNT_SCHEMA = (
    "dataset_id string, statements bigint, rejected bigint, typing bigint, dt_relational bigint, "
    "object_relational bigint, bnode_triple bigint"
)
ENTITY_COUNT_SCHEMA = "dataset_id string, entities bigint"
FILE_COUNT_SCHEMA = "file string, statements bigint, rejected bigint"
PREDICATE_COUNT_SCHEMA = "dataset_id string, predicate string, nTriples bigint"
INGEST_SCHEMA = (
    "dataset_id string, file string, line_no bigint, subject string, predicate string, object string, "
    "object_kind string, datatype string, lang string, kind string"
)
QUARANTINE_SCHEMA = "dataset_id string, file string, line_no bigint, value string"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _append_files(
    df: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str
) -> StreamingQuery:
    """Append to a Parquet table partitioned by ``dataset_id`` through the exactly-once file sink."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("dataset_id")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def _add_to_totals(
    count: Callable[[DataFrame], DataFrame], keys: list[str], path: str, schema: str
) -> Callable[[DataFrame, int], None]:
    """Store, after each micro-batch, its counts added to the totals of the batch before it.

    Totals alternate between two partitions of the table, so a batch never
    overwrites those it adds to. They are few next to the lines, so one task
    for each core writes them, however many partitions a shuffle has.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tasks = spark.sparkContext.defaultParallelism
        totals = count(batch).coalesce(tasks)
        if batch_id > 0:
            stored = spark.read.schema(f"{schema}, batch_id bigint, slot int").parquet(path)
            before = stored.where((F.col("slot") == (batch_id - 1) % 2) & (F.col("batch_id") == batch_id - 1))
            both = totals.unionByName(before.drop("batch_id", "slot"))
            sums = [F.sum(c).alias(c) for c in totals.columns if c not in keys]
            totals = both.groupBy(*keys).agg(*sums).coalesce(tasks)
        (
            totals.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)})
            .write.mode("overwrite")
            # The first batch of a new checkpoint starts the whole table anew.
            .option("partitionOverwriteMode", "dynamic" if batch_id > 0 else "static")
            .partitionBy("slot")
            .parquet(path)
        )

    return write


def _running_totals(
    df: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    keys: list[str],
    path: str,
    schema: str,
    checkpoint: str,
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    """Keep the totals under ``path`` equal to ``count`` over all rows of the stream so far."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _add_to_totals(count, keys, path, schema)
    )
    return _trigger(writer, available_now, interval).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop, raising the first failure."""
    for q in queries:
        q.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if has_files(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _latest_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The totals that the last micro-batch stored under ``path``."""
    stored = _read_or_empty(spark, path, f"{schema}, batch_id bigint, slot int")
    latest = stored.agg(F.max("batch_id").alias("batch_id"))
    return stored.join(latest, "batch_id", "left_semi").drop("batch_id", "slot")


# -- ingest and quarantine ---------------------------------------------------------------


def start_ingest(
    lines: DataFrame,
    registry: DataFrame,
    triples_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Append classified statements and rejected lines of arriving files, both partitioned by dataset."""
    result = classify_registered(lines, registry)
    return [
        _append_files(result.triples, triples_path, f"{checkpoint}/triples", available_now, interval),
        _append_files(result.quarantine, quarantine_path, f"{checkpoint}/quarantine", available_now, interval),
    ]


def start_rejects(
    lines: DataFrame,
    registry: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Append the rejected lines of arriving files to an append-only quarantine table."""
    quarantine = classify_registered(lines, registry).quarantine
    return [_append_files(quarantine, quarantine_path, f"{checkpoint}/quarantine", available_now, interval)]


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    return _read_or_empty(spark, path, INGEST_SCHEMA).select(*INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _read_or_empty(spark, path, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


# -- triples per predicate -------------------------------------------------------------------


def predicate_counts(triples: DataFrame) -> DataFrame:
    """``dataset_id, predicate, nTriples`` over statements; repeats count. Batch or stream."""
    return triples.groupBy("dataset_id", "predicate").agg(F.count(F.lit(1)).alias("nTriples"))


def start_predicate_counts(
    lines: DataFrame,
    registry: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Keep the triples per predicate and dataset of all files so far under ``out``; see ``read_predicate_counts``."""
    return [
        _running_totals(
            classify_registered(lines, registry).triples,
            predicate_counts,
            ["dataset_id", "predicate"],
            out,
            PREDICATE_COUNT_SCHEMA,
            f"{checkpoint}/predicate-totals",
            available_now,
            interval,
        )
    ]


def read_predicate_counts(spark: SparkSession, out: str) -> DataFrame:
    return _latest_totals(spark, out, PREDICATE_COUNT_SCHEMA)


# -- statements and rejected lines per file ----------------------------------------------------


def file_counts(lines: DataFrame) -> DataFrame:
    """``file, statements, rejected`` for every file, registered or not. Batch or stream."""
    parsed = nt.parse_lines(lines.select("file", "line_no", "value"))
    return parsed.groupBy("file").agg(
        F.count_if(F.col("status") == nt.STATUS_STATEMENT).alias("statements"),
        F.count_if(F.col("status") == nt.STATUS_REJECTED).alias("rejected"),
    )


def start_file_counts(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Keep the counts of each file so far under ``out``, so that a bad upload shows while it lands."""
    return [
        _running_totals(
            lines,
            file_counts,
            ["file"],
            out,
            FILE_COUNT_SCHEMA,
            f"{checkpoint}/file-totals",
            available_now,
            interval,
        )
    ]


def read_file_counts(spark: SparkSession, out: str) -> DataFrame:
    return _latest_totals(spark, out, FILE_COUNT_SCHEMA)


# -- per-dataset assertion counts ------------------------------------------------------------


def _count_columns() -> list[Column]:
    status = F.col("status")
    return [
        F.count_if(status == nt.STATUS_STATEMENT).alias("statements"),
        F.count_if(status == nt.STATUS_REJECTED).alias("rejected"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS],
    ]


def line_counts(assigned: DataFrame) -> DataFrame:
    """Per dataset: statements, rejected lines and statements of each kind. Batch or stream."""
    return assigned.groupBy("dataset_id").agg(*_count_columns())


def distinct_entities(assigned: DataFrame) -> DataFrame:
    """``dataset_id, subject`` once for every non-blank statement subject."""
    return (
        nt.statements(assigned)
        .where(~is_blank("subject"))
        .select("dataset_id", "subject")
        .dropDuplicates(["dataset_id", "subject"])
    )


def entity_counts(entities: DataFrame) -> DataFrame:
    return entities.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("entities"))


def _with_entities(counts: DataFrame, entities: DataFrame) -> DataFrame:
    return counts.join(entities, "dataset_id", "left").select(
        "dataset_id",
        "statements",
        "rejected",
        *KINDS,
        F.coalesce(F.col("entities"), F.lit(0)).cast("bigint").alias("entities"),
    )


def assertion_counts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """The batch result the streaming counts converge to, over all lines at once."""
    assigned = parse_registered(lines, registry)
    return _with_entities(line_counts(assigned), entity_counts(distinct_entities(assigned)))


def start_assertion_counts(
    lines: DataFrame,
    registry: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Keep per-dataset line and kind counts, and distinct entities, current under ``out``.

    Two queries: the counts are small totals per dataset; entities are
    deduplicated by (dataset, subject) in the state store, which then holds
    one key per distinct entity, and each micro-batch adds those that are new.
    At that size use the RocksDB state store provider, which keeps state on
    local disk rather than the heap.
    """
    assigned = parse_registered(lines, registry)
    return [
        _running_totals(
            assigned,
            line_counts,
            ["dataset_id"],
            f"{out}/counts",
            LINE_COUNT_SCHEMA,
            f"{checkpoint}/count-totals",
            available_now,
            interval,
        ),
        _running_totals(
            distinct_entities(assigned),
            entity_counts,
            ["dataset_id"],
            f"{out}/entities",
            ENTITY_COUNT_SCHEMA,
            f"{checkpoint}/entity-totals",
            available_now,
            interval,
        ),
    ]


def read_assertion_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = _latest_totals(spark, f"{out}/counts", LINE_COUNT_SCHEMA)
    entities = _latest_totals(spark, f"{out}/entities", ENTITY_COUNT_SCHEMA)
    return _with_entities(counts, entities)
