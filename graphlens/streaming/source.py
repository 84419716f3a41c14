"""The streaming source: a landing folder of Parquet line files read oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file string, line_no bigint, value string, file_modified timestamp"

# Files are taken regardless of how old their modification time is. Spark's
# file source otherwise ignores files more than seven days older than the
# newest one it has seen, and a file copied in late with its original time
# would be lost.
KEEP_FILES_OF_ANY_AGE = "36500d"

# Landed data per micro-batch. Small enough that a restart redoes little work,
# large enough that the cost of a batch (every task reports on its state to
# the driver) stays low, however many files the data came in.
BYTES_PER_TRIGGER = 256 << 20


def line_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Lines of every Parquet file in ``landing``, as a stream in modification-time order.

    A micro-batch takes about ``bytes_per_trigger`` bytes of new files, or ``files_per_trigger`` files when that is given.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", bytes_per_trigger)
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option(*limit)
        .option("maxFileAge", KEEP_FILES_OF_ANY_AGE)
        .option("latestFirst", "false")
        .parquet(landing)
    )
