"""A named warehouse table that holds the lines of every order's latest landed version.

Landing objects can arrive in any order, and an order can be sent again.  Each
run takes in the objects that are new, reduces them to one version an order and
appends these to a table of versions, which is bucketed by order id.  The
warehouse table is a view of the latest version of each order, found within
the buckets without a shuffle.  So a version that arrives late never replaces a
newer one, an order whose latest version is empty has no lines, and a batch
that is written again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.payload import PRODUCT_TYPE, typed_products
from orderlake.operators.landing import landed_fragments, landed_orders, order_objects
from orderlake.streaming.runner import run_available

# Versions compare by these columns, in this order; text compares byte by byte.
VERSION_ORDER = ("last_modified", "object_key", "position")
ORDER_COLUMNS = ("customer_id", "seller_id", "products", "order_value", "order_purchase_timestamp")
LATEST_LINES = """
CREATE VIEW IF NOT EXISTS {table} AS
SELECT order_id, CAST(place + 1 AS INT) AS line_no, latest.customer_id, latest.seller_id,
       product.product_code, product.product_name, product.product_price, product.product_qty,
       latest.order_value, latest.order_purchase_timestamp
FROM (SELECT order_id, max_by(struct({columns}), struct({version})) AS latest FROM {table}_versions GROUP BY order_id)
LATERAL VIEW posexplode(latest.products) AS place, product
"""


def open_order_table(spark: SparkSession, table: str, path: str, buckets: int = 64) -> str:
    """Makes ``table``, and ``<table>_versions`` behind it, known to the session's catalog.

    The data lie under ``path``, so a catalog that has lost the table can open it
    again with the same number of buckets.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_versions (order_id STRING, last_modified TIMESTAMP, object_key STRING, position INT, "
              f"customer_id STRING, seller_id STRING, products {PRODUCT_TYPE}, order_value INT, order_purchase_timestamp STRING) "
              f"USING parquet CLUSTERED BY (order_id) INTO {buckets} BUCKETS LOCATION '{path}'")
    spark.sql(LATEST_LINES.format(table=table, columns=", ".join(ORDER_COLUMNS), version=", ".join(VERSION_ORDER)))
    return table


def latest_versions(objects: DataFrame) -> DataFrame:
    """One row per order id: its latest version among ``objects``.

    A version is a parsed object with an order id whose value, prices and
    quantities are integers in int range; other objects are skipped.
    """
    versions = landed_orders(landed_fragments(order_objects(objects))).where("reason IS NULL AND order_id IS NOT NULL")
    fields = [c for c in (*VERSION_ORDER, *ORDER_COLUMNS)]
    return (versions.withColumn("products", typed_products(F.col("items")))
            .groupBy("order_id").agg(F.max_by(F.struct(*fields), F.struct(*VERSION_ORDER)).alias("latest"))
            .select("order_id", "latest.*"))


def merge_orders(objects: DataFrame, table: str, checkpoint: str) -> None:
    """Takes the objects of the stream ``objects`` that ``checkpoint`` has not seen into ``table``."""
    def merge(batch: DataFrame, _: int) -> None:
        versions = batch.sparkSession.table(f"{table}_versions")
        buckets = int(batch.sparkSession.sql(f"DESCRIBE EXTENDED {table}_versions").where("col_name = 'Num Buckets'").first()["data_type"])
        # One file for each bucket.
        latest_versions(batch).select(*versions.columns).repartition(buckets, "order_id").write.insertInto(f"{table}_versions")

    run_available(objects.writeStream.foreachBatch(merge), checkpoint)
    objects.sparkSession.catalog.refreshTable(f"{table}_versions")
