"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake.session import work_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # where this session's saved tables lie


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    What follows starts from files that every executor can read, so a lost
    executor costs the tasks it ran and not the whole lineage; the planner also
    learns the table's true size.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def portions(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that only a few texts at a time become Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def discard(table: DataFrame) -> None:
    """Removes the files of a table that :func:`saved` wrote in this session, once nothing reads it any more."""
    jvm, context = table.sparkSession._jvm, table.sparkSession._jsc
    folder = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    folder.getFileSystem(context.hadoopConfiguration()).delete(folder, True)
