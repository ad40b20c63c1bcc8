"""Running streaming queries to completion and reading what they committed.

Incremental jobs are Structured Streaming queries with a checkpoint: each run
(``trigger(availableNow=True)``) processes only input not committed before,
and a restart resumes from the last committed batch.  Sinks are either the
exactly-once file sink, or ``foreachBatch`` writers that overwrite one
``batch_id=<n>`` folder per micro-batch, so a replayed batch rewrites the
same folder instead of adding a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COLUMN = "batch_id"


def start_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
                    path: str | None = None, every: str | None = None) -> StreamingQuery:
    """Starts ``writer`` without waiting: on everything available now, or, with
    ``every`` (such as ``"60 seconds"``), continuously with one micro-batch per
    interval, so output is buffered by time."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.start(path) if path else w.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for every query; raises the first failure after all have stopped."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None,
                  path: str | None = None) -> StreamingQuery:
    """Starts ``writer`` on everything available now and waits for it to finish."""
    query = start_available(writer, checkpoint, name, path)
    await_all([query])
    return query


def batch_folder_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch to ``path/batch_id=<n>`` (replay-safe)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All committed batch folders under ``path``, with their ``batch_id``."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    return reader.load(path)


def latest_snapshot(batches: DataFrame) -> DataFrame:
    """Rows of the newest batch folder: the current result of a complete-mode query."""
    newest = batches.agg(F.max(BATCH_COLUMN)).scalar()
    return batches.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key across update-mode batches: the current value of each key."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (batches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn", BATCH_COLUMN))
