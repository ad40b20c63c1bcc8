"""Reports over the landing lake (the objects the delivery stream wrote)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import payload as P
from orderlake.functions.timeparse import hour_start, parse_utc_timestamp
from orderlake.operators import landing as L
from orderlake.sources.tables import read_table


def _objects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landing_objects")


def split_landing_objects(spark: SparkSession, base: str) -> DataFrame:
    """Each order object split into its JSON orders (and any cut fragment), in body order."""
    frags = L.landed_fragments(L.order_objects(_objects(spark, base)), keep=())
    ok = F.col("obj").isNotNull()
    return frags.select("object_key", "position", "raw", ok.alias("ok"),
                        F.when(ok, P.string_value(F.col("obj")["order_id"])).alias("order_id"))


def staging_hourly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Lines, orders, units and revenue per purchase-hour partition of the staging lines."""
    lines = L.staging_lines(_objects(spark, base))
    return (lines.groupBy(*L.HOUR_KEYS)
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum(F.col("product_qty").cast("bigint")).alias("units"),
                 F.sum(F.col("product_price").cast("bigint") * F.col("product_qty").cast("bigint")).alias("revenue")))


def late_staging_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per purchase hour: landed objects and lines that arrived over an hour after it closed."""
    frags = L.landed_fragments(L.order_objects(_objects(spark, base))).where(F.col("obj").isNotNull())
    timed = frags.select(
        "last_modified",
        hour_start(parse_utc_timestamp(P.text_value(F.col("obj")["order_purchase_timestamp"]))).alias("purchase_hour"),
        F.coalesce(F.size(P.variant_list(F.col("obj")["products"])), F.lit(0)).alias("n_lines"),
    ).where(F.col("purchase_hour").isNotNull())
    delay_us = F.unix_micros("last_modified") - (F.unix_micros("purchase_hour") + F.lit(3_600_000_000))
    late = timed.select("purchase_hour", "n_lines", delay_us.alias("delay_us")).where(
        F.col("delay_us") > F.lit(3_600_000_000))
    return (late.groupBy("purchase_hour")
            .agg(F.count(F.lit(1)).alias("late_objects"),
                 F.sum(F.col("n_lines").cast("bigint")).alias("late_lines"),
                 F.floor(F.max("delay_us") / F.lit(3_600_000_000)).cast("bigint").alias("max_delay_hours")))


def landing_current_orders(spark: SparkSession, base: str) -> DataFrame:
    """One row per landed order id: the latest landed version and how many versions exist."""
    frags = L.landed_fragments(L.order_objects(_objects(spark, base))).where(F.col("obj").isNotNull())
    obj = F.col("obj")
    versions = frags.select(
        P.text_value(obj["order_id"]).alias("order_id"), "object_key", "position", "last_modified",
        P.text_value(obj["customer_id"]).alias("customer_id"),
        P.text_value(obj["seller_id"]).alias("seller_id"),
        P.text_value(obj["order_purchase_timestamp"]).alias("order_purchase_timestamp"),
        F.size(P.variant_list(obj["products"])).alias("n_products_raw"),
        P.variant_list(obj["products"]).isNotNull().alias("is_list"),
        P.number_value(obj["order_value"]).alias("stored_value"),
    ).where(F.col("order_id").isNotNull())
    latest = F.max_by(
        F.struct("object_key", "position", "customer_id", "seller_id", "order_purchase_timestamp",
                 F.when(F.col("is_list"), F.col("n_products_raw")).cast("int").alias("n_products"),
                 "stored_value"),
        F.struct("last_modified", "position"))
    return (versions.groupBy("order_id")
            .agg(latest.alias("v"), F.count(F.lit(1)).alias("versions"))
            .select("order_id", "v.*", "versions"))


def landing_value_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Landed orders whose stored value differs from the sum of price x quantity."""
    frags = L.landed_fragments(L.order_objects(_objects(spark, base)), keep=()).where(F.col("obj").isNotNull())
    obj = F.col("obj")
    items = P.variant_list(obj["products"])

    def price(x):
        return P.number_value(F.call_function("variant_get", x, F.lit("$.product_price")))

    def qty(x):
        return P.number_value(F.call_function("variant_get", x, F.lit("$.product_qty")))

    numeric = F.coalesce(F.forall(items, lambda x: price(x).isNotNull() & qty(x).isNotNull()), F.lit(False))
    computed = F.aggregate(items, F.lit(0.0).cast("double"), lambda acc, x: acc + price(x) * qty(x))
    checked = frags.select(
        "object_key", "position", P.text_value(obj["order_id"]).alias("order_id"),
        P.number_value(obj["order_value"]).alias("stored_value"),
        F.when(numeric, computed).alias("computed_value"))
    return checked.where(F.col("stored_value").isNotNull() & F.col("computed_value").isNotNull()
                         & (F.col("stored_value") != F.col("computed_value")))


def landing_failure_records(spark: SparkSession, base: str) -> DataFrame:
    """Each record of the delivery-failure objects, with its error and decoded payload."""
    parsed = L.failure_records(_objects(spark, base))
    obj = F.col("obj")
    return parsed.select(
        "object_key", "position",
        P.text_value(obj["errorCode"]).alias("error_code"),
        P.text_value(obj["errorMessage"]).alias("error_message"),
        F.call_function("try_variant_get", obj["attemptsMade"], F.lit("$"), F.lit("int")).alias("attempts"),
        "raw_data",
        P.decode_text(F.col("raw_data")).alias("raw_text"))


def landing_file_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Object count, bytes, empty and small objects per key family of the landing bucket."""
    key = F.col("object_key")
    family = (F.when(key.startswith(L.ORDER_PREFIX), "orders")
              .when(key.startswith(L.ERROR_PREFIX), "order-errors").otherwise("other"))
    return (_objects(spark, base).groupBy(family.alias("key_family"))
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("total_bytes"),
                 F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty_objects"),
                 F.count(F.when(F.col("size_bytes") < 1000, 1)).alias("under_1kb"),
                 F.max("size_bytes").alias("max_bytes"),
                 (F.sum("size_bytes") / F.count(F.lit(1))).cast("double").alias("avg_bytes")))
