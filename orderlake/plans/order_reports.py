"""Business reports over current orders.

Every report starts from :func:`orderlake.operators.records.current_orders`
(one row per order, latest lake-valid version) and its product lines.
Aggregations are keyed by day, hour, seller, customer or product; Spark's
partial aggregation combines rows before each shuffle, so a hot seller only
adds one pre-aggregated row per task to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timeparse import hour_start, utc_date
from orderlake.operators import records as R
from orderlake.operators.sessions import sessionize
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources.tables import read_table


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return R.current_orders(read_table(spark, base, "order_stream"))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return R.order_lines(_orders(spark, base))


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("purchase_ts").isNotNull()).withColumn(
        "purchase_date", utc_date(F.col("purchase_ts")))


def hourly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders, lines, units and revenue per UTC purchase hour (null hour: unreadable time)."""
    return (_lines(spark, base)
            .groupBy(hour_start(F.col("purchase_ts")).alias("purchase_hour"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("product_qty").cast("bigint")).alias("units"),
                 F.sum("line_revenue").alias("revenue")))


def daily_seller_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders, distinct customers and revenue per purchase day and seller."""
    return (_timed(_orders(spark, base))
            .groupBy("purchase_date", "seller_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("order_value").alias("revenue")))


def _top_per_day(ranked: DataFrame, metric: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows with a larger metric that day) is at most ``k``.

    The filter on ``rank`` lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most ``k`` rows (plus ties) per day.
    """
    w = Window.partitionBy("purchase_date").orderBy(F.col(metric).desc())
    return ranked.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def top_sellers_per_day(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` sellers by revenue for each purchase day, ties kept."""
    per_seller = (_timed(_lines(spark, base)).where(F.col("seller_id").isNotNull())
                  .groupBy("purchase_date", "seller_id")
                  .agg(F.sum("line_revenue").alias("revenue")))
    return _top_per_day(per_seller, "revenue", k)


def top_products_per_day(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by units for each purchase day, ties kept."""
    per_product = (_timed(_lines(spark, base)).where(F.col("product_code").isNotNull())
                   .groupBy("purchase_date", "product_code")
                   .agg(F.sum(F.col("product_qty").cast("bigint")).alias("units"),
                        F.sum("line_revenue").alias("revenue")))
    return _top_per_day(per_product, "units", k)


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: orders, spend, first and last purchase, distinct sellers."""
    return (_orders(spark, base).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_value").alias("spend"),
                 F.min("purchase_ts").alias("first_purchase"),
                 F.max("purchase_ts").alias("last_purchase"),
                 F.count_distinct("seller_id").alias("sellers")))


def new_vs_returning_customers(spark: SparkSession, base: str) -> DataFrame:
    """Per purchase day: buying customers, those buying for the first time, the rest."""
    days = (_timed(_orders(spark, base)).where(F.col("customer_id").isNotNull())
            .select("customer_id", "purchase_date").distinct())
    first = Window.partitionBy("customer_id")
    flagged = days.withColumn("is_new", F.col("purchase_date") == F.min("purchase_date").over(first))
    return (flagged.groupBy("purchase_date")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
                 F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers")))


def basket_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Orders and mean order value per number of products in the order."""
    return (_orders(spark, base).groupBy("n_products")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("order_value").cast("double")).alias("avg_value")))


def product_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Products sold at more than one price, with their price range and line count."""
    return (_lines(spark, base).where(F.col("product_code").isNotNull())
            .groupBy("product_code")
            .agg(F.count_distinct("product_price").alias("prices"),
                 F.min("product_price").alias("min_price"),
                 F.max("product_price").alias("max_price"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.col("prices") >= 2))


def normal_name(name):
    """Trimmed, white-space runs collapsed to one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def product_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Product codes sold under several names, with the name used on most lines."""
    named = (_lines(spark, base)
             .where(F.col("product_code").isNotNull() & F.col("product_name").isNotNull())
             .groupBy("product_code", "product_name").agg(F.count(F.lit(1)).alias("n")))
    return (named.groupBy("product_code")
            .agg(F.count(F.lit(1)).alias("names"),
                 F.count_distinct(normal_name(F.col("product_name"))).alias("normal_names"),
                 F.min_by("product_name", F.struct(-F.col("n"), F.col("product_name"))).alias("canonical_name"))
            .where(F.col("names") >= 2))


def revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Lines and revenue by day and seller, with day, seller and grand subtotals."""
    lines = _timed(_lines(spark, base))
    level = (F.when(F.col("g") == 0, "date_seller").when(F.col("g") == 1, "date")
             .when(F.col("g") == 2, "seller").otherwise("all"))
    return (lines.cube("purchase_date", "seller_id")
            .agg(F.grouping_id().alias("g"), F.count(F.lit(1)).alias("lines"),
                 F.sum("line_revenue").alias("revenue"))
            .select(level.alias("level"), "purchase_date", "seller_id", "lines", "revenue"))


def customer_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Shopping sessions per customer: a gap over ``gap_minutes`` starts a new one."""
    ensure_checkpoint_dir(spark)
    orders = _timed(_orders(spark, base)).where(F.col("customer_id").isNotNull())
    # Sessionizing reads its input three times; a reliable checkpoint decodes
    # the stream once and lets every branch read the same orders.
    orders = orders.select("customer_id", "order_id", "purchase_ts", "order_value").checkpoint()
    sessions = sessionize(orders, "customer_id", "purchase_ts", gap_minutes * 60, tie="order_id")
    return (sessions.groupBy("customer_id", "session")
            .agg(F.min("purchase_ts").alias("session_start"), F.max("purchase_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue"))
            .drop("session"))


def order_value_outliers(spark: SparkSession, base: str, min_orders: int = 20,
                         threshold: float = 3.0) -> DataFrame:
    """Orders more than ``threshold`` standard deviations from their seller's mean value."""
    orders = _orders(spark, base).where(F.col("seller_id").isNotNull())
    stats = (orders.groupBy("seller_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.col("order_value").cast("double")).alias("seller_mean"),
                  F.stddev_pop(F.col("order_value").cast("double")).alias("seller_stddev"))
             .where((F.col("n") >= min_orders) & (F.col("seller_stddev") > 0)))
    joined = orders.join(stats, "seller_id")
    dev = F.col("order_value") - F.col("seller_mean")
    return (joined.where(F.abs(dev) > threshold * F.col("seller_stddev"))
            .select("order_id", "seller_id", "order_value", "seller_mean", "seller_stddev",
                    (dev / F.col("seller_stddev")).alias("z")))


def seller_status_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Orders, lines and revenue per directory status of the seller ('unknown' if unlisted)."""
    directory = read_table(spark, base, "seller_directory").select("seller_id", "status")
    lines = _lines(spark, base).join(directory, "seller_id", "left")
    return (lines.withColumn("status", F.coalesce(F.col("status"), F.lit("unknown")))
            .groupBy("status")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.sum("line_revenue").alias("revenue")))
