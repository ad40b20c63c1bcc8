"""Record-level reports over the order stream.

Each function takes a Spark session and the folder that holds the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import payload as P
from orderlake.functions.timeparse import utc_date
from orderlake.operators import records as R
from orderlake.sources.tables import read_table


def _stream(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_stream")


def decode_order_records(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct stream record with its lake check result and order fields.

    The payload is decoded before de-duplication so the shuffle carries only
    the small decoded columns, never the raw payload.
    """
    decoded = R.decode_records(_stream(spark, base), only_strings=True)
    return R.distinct_records(decoded.select(
        "record_id", "seq", "status", "error", "order_id", "customer_id", "seller_id",
        "order_purchase_timestamp", "n_products"))


def order_record_errors(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine view: distinct records failing a lake rule, with raw payload and reason."""
    decoded = R.decode_records(_stream(spark, base)).where(F.col("error").isNotNull())
    return R.distinct_records(decoded.select("record_id", "seq", "arrival_ts", "data", "error"))


def current_orders(spark: SparkSession, base: str) -> DataFrame:
    """One row per order: its latest lake-valid version, purchase instant and value."""
    return R.current_orders(_stream(spark, base)).select(
        "order_id", "seq", "record_id", "arrival_ts", "customer_id", "seller_id",
        "order_purchase_timestamp", "purchase_ts", "n_products", "order_value", "versions")


def order_version_history(spark: SparkSession, base: str) -> DataFrame:
    """First and last lake-valid version of every order that was sent more than once."""
    decoded = R.decode_records(_stream(spark, base))
    version = F.struct("seq", "order_value", "n_products", "arrival_ts")
    per_order = decoded.groupBy("order_id").agg(
        F.count_distinct(F.when(F.col("error").isNull(), F.col("record_id"))).alias("versions"),
        F.min_by(version, R.valid_seq()).alias("first"),
        F.max_by(version, R.valid_seq()).alias("last"),
    ).where((F.col("versions") >= 2) & F.col("first").isNotNull())
    delay_us = F.unix_micros(F.col("last.arrival_ts")) - F.unix_micros(F.col("first.arrival_ts"))
    return per_order.select(
        "order_id", "versions",
        F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"),
        F.col("first.order_value").alias("first_value"), F.col("last.order_value").alias("last_value"),
        F.col("first.n_products").alias("first_products"), F.col("last.n_products").alias("last_products"),
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def replayed_records(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once, with their shard and copy count."""
    return (_stream(spark, base).groupBy("record_id")
            .agg(F.min("shard_id").alias("shard_id"), F.min("seq").alias("seq"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def arrival_lag_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per purchase day: orders and how many first arrived over an hour or a day late."""
    decoded = R.decode_records(_stream(spark, base))
    first = (decoded.groupBy("order_id")
             .agg(F.min_by(F.struct("arrival_ts", "order_purchase_timestamp"), R.valid_seq()).alias("f"))
             .where(F.col("f").isNotNull())
             .select("f.*"))
    first = R.with_purchase_ts(first).where(F.col("purchase_ts").isNotNull())
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("purchase_ts")
    return (first.select(utc_date(F.col("purchase_ts")).alias("purchase_date"), lag_us.alias("lag_us"))
            .groupBy("purchase_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("lag_us") > 3_600_000_000, 1)).alias("late_1h"),
                 F.count(F.when(F.col("lag_us") > 86_400_000_000, 1)).alias("late_1d"),
                 F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds")))


def partition_key_skew(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records per partition key, with its share of the stream and of its shard.

    Counts are pre-aggregated per key; shard totals form a table with one row
    per shard.  It is joined back without a broadcast hint: adaptive execution
    measures it after its shuffle and broadcasts it only when it is small,
    falling back to a sort-merge join otherwise.
    """
    per_key = (_stream(spark, base).groupBy("partition_key")
               .agg(F.min("shard_id").alias("shard_id"), F.count_distinct("record_id").alias("records")))
    shards = per_key.groupBy("shard_id").agg(F.sum("records").alias("shard_records"))
    all_records = per_key.agg(F.sum("records")).scalar()
    return (per_key.join(shards, "shard_id")
            .select("partition_key", "shard_id", "records",
                    (F.col("records") / all_records).cast("double").alias("share"),
                    (F.col("records") / F.col("shard_records")).cast("double").alias("shard_share")))


def encode_transform_results(spark: SparkSession, base: str) -> DataFrame:
    """In-flight transform result per distinct record: ``Ok`` plus the valued order
    re-encoded as base64 JSON, or ``ProcessingFailed`` with the payload unchanged.

    Values keep the types they were sent with: a numeric id stays a number."""
    decoded = R.decode_records(_stream(spark, base), as_sent=True)
    sent = F.col("sent")
    products = F.transform(P.variant_list(sent["products"]), lambda item: F.struct(
        *[F.call_function("variant_get", item, F.lit(f"$.{k}"), F.lit("variant")).alias(k) for k in P.PRODUCT_FIELDS]))
    valued = F.struct(*[sent[k].alias(k) for k in R.ORDER_FIELDS], products.alias("products"), "order_value")
    body = F.to_json(valued, {"ignoreNullFields": "false"})
    encoded = F.regexp_replace(F.base64(F.encode(body, "UTF-8")), r"[\r\n]", "")
    ok = F.col("error").isNull()
    return R.distinct_records(decoded.select(
        "record_id",
        F.when(ok, F.lit("Ok")).otherwise(F.lit("ProcessingFailed")).alias("result"),
        F.when(ok, encoded).otherwise(F.col("data")).alias("data")))
