"""Readers for the order-flow tables.

Every table is a Parquet dataset named ``<name>.parquet`` under a base folder
given by the caller.  Batch readers let Catalyst prune columns and push
filters into the scan; streaming readers list the base folder with a glob
filter so one table can be followed as a file stream with its own
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.streams import read_records

# Declared schemas of the raw order-flow tables (Spark DDL).
ORDER_STREAM_SCHEMA = (
    "record_id string, seq bigint, shard_id string, partition_key string, "
    "arrival_ts timestamp, data string"
)
LANDING_OBJECTS_SCHEMA = (
    "object_key string, etag string, size_bytes bigint, last_modified timestamp, body string"
)
BUCKET_NOTIFICATIONS_SCHEMA = (
    "message_id string, received_at timestamp, receive_count int, body string"
)
BUS_EVENTS_SCHEMA = (
    "event_id string, event_time timestamp, source string, detail_type string, "
    "detail struct<bucket:struct<name:string>,"
    "object:struct<key:string,size:bigint,etag:string>,reason:string>"
)
FILE_AUDIT_SCHEMA = "file_name string, file_etag string, file_size string, pipeline_layer string"
SELLER_DIRECTORY_SCHEMA = (
    "seller_id string, seller_name string, country_code string, joined_at timestamp, status string"
)

SCHEMAS = {
    "order_stream": ORDER_STREAM_SCHEMA,
    "landing_objects": LANDING_OBJECTS_SCHEMA,
    "bucket_notifications": BUCKET_NOTIFICATIONS_SCHEMA,
    "bus_events": BUS_EVENTS_SCHEMA,
    "file_audit": FILE_AUDIT_SCHEMA,
    "seller_directory": SELLER_DIRECTORY_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables whose rows carry payloads that are expensive to decode per row.
PAYLOAD_TABLES = ("order_stream", "landing_objects", "bucket_notifications")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch scan of one table; declared schema when the table is one of ours.

    A payload table stored in fewer splits than the session has cores is
    spread over all cores, so row decoding is not left to one task; a large
    table already has enough splits and is read as it is.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base, name))
    if name in PAYLOAD_TABLES:
        df = spread_small_scan(spark, df)
    return df


def spread_small_scan(spark: SparkSession, df: DataFrame) -> DataFrame:
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the scan's splits read as they are.
        return df
    return df.repartition(cores) if splits < cores else df


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table: new files named ``<name>.parquet`` or under that folder.

    Works whether the table is a single file or a folder of part files.  A
    micro-batch can be capped by file count or by bytes (not both), which with
    a processing-time trigger buffers delivery by size or time.
    """
    if max_files_per_trigger and max_bytes_per_trigger:
        raise ValueError("cap a micro-batch by files or by bytes, not both")
    options = file_options(spark, base, name)
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if max_bytes_per_trigger:
        options["maxBytesPerTrigger"] = str(int(max_bytes_per_trigger))
    stream = read_records(spark, "parquet", options, SCHEMAS[name])
    # A table kept in one file feeds each micro-batch through one task; spread
    # payload tables over the session's cores before they are decoded.
    if name in PAYLOAD_TABLES and "pathGlobFilter" in options:
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def file_options(spark: SparkSession, base: str, name: str) -> dict[str, str]:
    """Options of a file stream that follows one table, be it a file or a folder of files."""
    path = table_path(base, name)
    return {"path": path} if is_directory(spark, path) else {"path": base, "pathGlobFilter": f"{name}.parquet"}


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
