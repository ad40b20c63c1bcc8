"""Catalog tables over files that were written at different times.

The columns come from the files' own footers, so a column added later, or a
number that became wider, is part of the table whichever file is found first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# From narrow to wide; a column takes the widest type that any file gives it.
WIDER = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def file_columns(spark: SparkSession, path: str) -> DataFrame:
    """``name, type, place``: the columns of all Parquet files under ``path``, read from the footers by Spark's tasks."""
    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = set()
            for file in batch["path"]:
                store, name = fs.FileSystem.from_uri(file)
                with store.open_input_file(name) as source:
                    columns |= {(f.name, from_arrow_type(f.type).simpleString(), i) for i, f in enumerate(pq.read_schema(source))}
            yield pd.DataFrame(sorted(columns), columns=["name", "type", "place"])

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path).select("path"))
    return files.mapInPandas(footers, "name string, type string, place int").distinct()


def merged_type(name: str, types: set[str]) -> str:
    for order in WIDER:
        if types <= set(order):
            return max(types, key=order.index)
    if len(types) > 1:
        raise ValueError(f"column {name} has types that no common one can hold: {', '.join(sorted(types))}")
    return min(types)


def register_files(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Registers the Parquet files under ``path`` as table ``name`` and returns it; call it again when files were added.

    Columns, types and partitions are found from the files.  Columns that some files
    lack are null there.  Only the catalog entry is replaced, and only if it belongs to this path.
    """
    found = file_columns(spark, path).groupBy("name").agg(F.collect_set("type").alias("types"), F.max("place").alias("place"))
    columns = [f"`{r.name}` {merged_type(r.name, set(r.types))}" for r in sorted(found.collect(), key=lambda r: (r.place, r.name))]
    whole = spark.read.schema(", ".join(columns)).parquet(path).schema  # adds the partition columns, from the folders' names
    keys = [f"`{f.name}`" for f in whole.fields[len(columns):]]
    if spark.catalog.tableExists(name):
        known = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
        if known.get("Type") != "EXTERNAL" or fs.FileSystem.from_uri(known["Location"])[1] != fs.FileSystem.from_uri(path)[1].rstrip("/"):
            raise ValueError(f"{name} is another table")
        if spark.table(name).schema != whole:
            spark.sql(f"DROP TABLE {name}")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet {'PARTITIONED BY (' + ', '.join(keys) + ')' if keys else ''} LOCATION '{path}'")
    if keys:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
