"""Jobs that put the landing lake in order: merging small files and retrying failed deliveries.

Both remember in their checkpoint what they have taken in, and write each
batch to folders of its own, so a batch that is repeated after a stop replaces
its output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.payload import text_value
from orderlake.functions.timeparse import utc_date
from orderlake.operators.landing import failure_records, landed_fragments, order_objects
from orderlake.operators.records import ORDER_FIELDS, decode_records
from orderlake.sinks.prefixes import prefix, write_by_prefix
from orderlake.streaming.runner import BATCH_COLUMN, run_available

COMPACTED_SCHEMA = "object_key string, position int, order_json string, landed_date date"
OUTCOME_SCHEMA = "object_key string, position int, outcome string, order_id string, order_value bigint, raw_data string"


def compact_files(files: DataFrame, compacted: str, fragments: str, checkpoint: str, file_bytes: int = 256 * 1024 * 1024) -> None:
    """Gathers the orders of many small landing files in one file per day, or more where a day exceeds ``file_bytes``.

    Each order keeps its exact text, its source file and its place there.  Cut or
    unparsable fragments go to ``fragments`` in the same form.  The source files are
    left as they are: what ``compacted`` holds need not be read from them again,
    and their owner can let them expire.
    """
    def compact(batch: DataFrame, batch_id: int) -> None:
        found = landed_fragments(order_objects(batch)).select(
            utc_date(F.col("last_modified")).alias("landed_date"), "object_key", "position", F.col("raw").alias("order_json"),
            F.col("obj").isNotNull().alias("parsed")).persist()
        try:
            orders = found.where("parsed").drop("parsed")
            days = orders.groupBy("landed_date").agg(F.ceil(F.sum(F.octet_length("order_json")) / file_bytes).alias("files"))
            placed = orders.join(days, "landed_date").withColumn("part", F.pmod(F.xxhash64("object_key"), F.col("files"))).drop("files")
            (placed.repartition("landed_date", "part").sortWithinPartitions("landed_date", "part", "object_key", "position")
             .write.mode("overwrite").partitionBy("landed_date", "part").parquet(f"{compacted}/{BATCH_COLUMN}={batch_id}"))
            found.where("NOT parsed").drop("parsed").withColumnRenamed("order_json", "fragment").write.mode("overwrite").json(
                f"{fragments}/{BATCH_COLUMN}={batch_id}")
        finally:
            found.unpersist()

    run_available(files.writeStream.foreachBatch(compact), f"{checkpoint}/compact")


def redrive_failures(objects: DataFrame, lake: DataFrame, landing: str, outcomes: str, checkpoint: str) -> None:
    """Checks the records on which delivery failed once more and delivers those that are valid.

    ``objects`` is a stream of landing objects, of which those under the failure
    prefix are taken; ``lake`` holds all landing objects as they are now.  A valid order
    is ``superseded`` when the lake has an object of that order written after the failure, and is
    else ``delivered`` as landing JSON under its own prefix.  Every record gets a row in ``outcomes``; those not delivered
    keep their raw data there.
    """
    orders = landed_fragments(order_objects(lake)).select(text_value(F.col("obj")["order_id"]).alias("order_id"), "last_modified")
    landed = orders.groupBy("order_id").agg(F.max("last_modified").alias("landed_at"))

    def redrive(batch: DataFrame, batch_id: int) -> None:
        failed = failure_records(batch).select("object_key", "position", "last_modified", "raw_data")
        records = decode_records(failed, data="raw_data").withColumn("order_id", F.when(F.col("error").isNull(), F.col("order_id")))
        later = F.when(F.col("landed_at") > F.col("last_modified"), F.lit("superseded")).otherwise(F.lit("delivered"))
        checked = records.join(landed, "order_id", "left").withColumn("outcome", F.coalesce("error", later)).persist()
        delivered = F.col("outcome") == "delivered"
        try:
            write_by_prefix(checked.where(delivered).select(*ORDER_FIELDS, "products", "order_value", prefix("orders", ["order_id"]).alias("landing_prefix")),
                            landing, "orders", ["order_id"], f"redrive-{batch_id}", folders=False)
            checked.select("object_key", "position", "outcome", "order_id", "order_value", F.when(~delivered, F.col("raw_data")).alias("raw_data")).write.mode(
                "overwrite").json(f"{outcomes}/{BATCH_COLUMN}={batch_id}")
        finally:
            checked.unpersist()

    run_available(objects.writeStream.foreachBatch(redrive), f"{checkpoint}/redrive")
