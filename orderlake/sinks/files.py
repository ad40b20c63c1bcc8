"""Sinks: partitioned lake files, catalog tables and the final SQL step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def write_partitioned(df: DataFrame, fmt: str, path: str, keys: tuple[str, ...], mode: str = "append", files: int = 4) -> None:
    """Writes in a caller-chosen format, partitioned by ``keys``, with at most ``files`` files for each partition.

    Rows of one partition meet in a few tasks first, so a write of many tasks does
    not leave a small file from each of them in every folder.
    """
    part = F.pmod(F.xxhash64(*[c for c in df.columns if c not in keys]), F.lit(files))
    df.repartition(*keys, part).write.mode(mode).format(fmt).partitionBy(*keys).save(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: str | None = None) -> str:
    """Registers an external catalog table over ``path``, discovering its schema and
    partition folders from the files, and refreshes it so new files are seen.  A
    folder without rows has nothing to discover and gets ``schema``."""
    if not spark.catalog.tableExists(name):
        empty = schema and spark.read.schema(schema).format(fmt).load(path).isEmpty()
        spark.sql(f"CREATE TABLE {name} {f'({schema})' if empty else ''} USING {fmt} LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        try:
            spark.catalog.recoverPartitions(name)
        except Exception as err:
            # Tables whose partitions live only in the file listing need no recovery.
            if "NOT_SUPPORTED" not in str(err) and "not supported" not in str(err).lower():
                raise
    spark.catalog.refreshTable(name)
    return name


def promote_final(spark: SparkSession, sql: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Runs a caller-supplied SQL step and replaces (or appends to) the final table at ``path``."""
    spark.sql(sql).write.mode(mode).parquet(path)
    return spark.read.parquet(path)
