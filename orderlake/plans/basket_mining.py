"""Basket analysis over current orders: product pairs, frequent itemsets, rules.

A basket is the set of non-null product codes of one current order.  Pairs
are generated inside each basket with array functions (no self-join), then
counted with partial aggregation.  Frequent itemsets use Spark ML's
parallel FP-growth, whose work is split by item across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import records as R
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources.tables import read_table


def baskets(orders: DataFrame) -> DataFrame:
    """``order_id, items``: sorted distinct non-null codes per order with at least one."""
    codes = F.filter(F.transform("products", lambda p: p["product_code"]), lambda c: c.isNotNull())
    return (orders.select("order_id", F.array_sort(F.array_distinct(codes)).alias("items"))
            .where(F.size("items") > 0))


def _baskets(spark: SparkSession, base: str) -> DataFrame:
    return baskets(R.current_orders(read_table(spark, base, "order_stream")))


def product_pair_counts(spark: SparkSession, base: str, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different codes bought together in at least ``min_orders`` orders."""
    b = _baskets(spark, base).where(F.size("items") >= 2)
    firsts = b.select("items", F.posexplode("items").alias("i", "code_a"))
    pairs = firsts.select("code_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("code_b"))
    return (pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def support_threshold(n_baskets: int, min_count: int = 5, min_share: float = 0.001) -> int:
    return max(min_count, math.ceil(min_share * n_baskets))


def _fpgrowth(spark: SparkSession, base: str, min_confidence: float = 0.3):
    from pyspark.ml.fpm import FPGrowth

    ensure_checkpoint_dir(spark)
    # Counting baskets and fitting both read them; a reliable checkpoint
    # decodes the stream once.
    b = _baskets(spark, base).select("items").checkpoint()
    m = b.count()
    threshold = support_threshold(m)
    # FP-growth turns the support share back into ceil(share * m); half a basket
    # of slack keeps that at exactly ``threshold`` despite rounding.
    share = (threshold - 0.5) / m if m else 1.0
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(b)
    return model, m, threshold


def frequent_product_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """Code sets contained in at least max(5, 0.1% of baskets) baskets."""
    model, _, threshold = _fpgrowth(spark, base)
    return (model.freqItemsets.where(F.col("freq") >= threshold)
            .select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                    F.col("freq").cast("bigint").alias("baskets")))


def product_association_rules(spark: SparkSession, base: str, min_confidence: float = 0.3) -> DataFrame:
    """Rules X -> y from frequent sets, with support, confidence and lift."""
    model, m, threshold = _fpgrowth(spark, base, min_confidence)
    sets = model.freqItemsets.where(F.col("freq") >= threshold).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("double").alias("freq"))
    rules = (sets.where(F.size("items") >= 2)
             .select(F.col("items").alias("s"), F.col("freq").alias("s_freq"),
                     F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("s", F.col("consequent"))))
    x = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("x_freq"))
    y = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                F.col("freq").alias("y_freq"))
    conf = F.col("s_freq") / F.col("x_freq")
    return (rules.join(x, "antecedent").join(y, "consequent")
            .where(conf >= min_confidence)
            .select("antecedent", "consequent", (F.col("s_freq") / F.lit(m)).alias("support"),
                    conf.alias("confidence"), (conf / (F.col("y_freq") / F.lit(m))).alias("lift")))
