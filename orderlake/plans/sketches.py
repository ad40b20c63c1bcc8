"""Approximate and sampled views of current orders.

These trade exactness for bounded memory per group: HyperLogLog++ for
distinct customers, Greenwald-Khanna quantile summaries for order values,
and a hash-based Bernoulli sample that stays the same when a task is retried
(unlike ``rand()`` after a shuffle, whose row order may change on recompute).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timeparse import utc_date
from orderlake.operators import records as R
from orderlake.sources.tables import read_table


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return R.current_orders(read_table(spark, base, "order_stream"))


def approx_distinct_customers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per purchase day and seller (HyperLogLog++)."""
    orders = _orders(spark, base).where(F.col("purchase_ts").isNotNull() & F.col("customer_id").isNotNull())
    return (orders.groupBy(utc_date(F.col("purchase_ts")).alias("purchase_date"), "seller_id")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_est")))


def approx_order_value_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Exact order count and approximate 50th, 90th and 99th percentile of order value per seller."""
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (_orders(spark, base).groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("seller_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(spark: SparkSession, base: str, min_share: float = 0.005) -> DataFrame:
    """Product codes on at least ``min_share`` of all coded order lines, with their line counts.

    Counts are combined per task before the shuffle; the grand total is a
    scalar subquery over the per-code counts.
    """
    lines = R.order_lines(_orders(spark, base)).where(F.col("product_code").isNotNull())
    per_code = lines.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines_est"))
    total = per_code.agg(F.sum("lines_est")).scalar()
    return per_code.where(F.col("lines_est") >= F.lit(min_share) * total)


def stratified_order_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """Each current order kept independently with probability ``fraction`` in its seller stratum.

    The draw is a hash of order id and seed, so every seller stratum (null
    included) is sampled at the same rate and a retried task draws the same rows.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(scale))
    return (_orders(spark, base).where(draw < F.lit(int(fraction * scale)))
            .select("order_id", "seller_id", "customer_id", "order_value"))
