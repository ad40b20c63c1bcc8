"""Connected buying communities of customers and sellers.

Customers and sellers are nodes; each current order with both ids links them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import records as R
from orderlake.operators.graph import connected_components
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources.tables import read_table

_SEP = "\u0000"


def _key(node, kind_letter: str):
    # Sorting keys by text sorts by node id first: the separator is the
    # smallest character, so a shorter id that prefixes a longer one wins.
    return F.concat(node, F.lit(_SEP + kind_letter))


def customer_seller_components(spark: SparkSession, base: str) -> DataFrame:
    """Every customer and seller with the least node id of its component and its size."""
    ensure_checkpoint_dir(spark)
    orders = R.current_orders(read_table(spark, base, "order_stream"))
    customers = orders.where(F.col("customer_id").isNotNull()).select(
        _key(F.col("customer_id"), "c").alias("src"), F.lit(None).cast("string").alias("dst"))
    sellers = orders.where(F.col("seller_id").isNotNull()).select(
        _key(F.col("seller_id"), "s").alias("src"), F.lit(None).cast("string").alias("dst"))
    links = orders.where(F.col("customer_id").isNotNull() & F.col("seller_id").isNotNull()).select(
        _key(F.col("customer_id"), "c").alias("src"), _key(F.col("seller_id"), "s").alias("dst"))
    # A node with no edge is linked to itself so it still gets a label.
    loops = customers.union(sellers).select("src", F.col("src").alias("dst"))
    labels = connected_components(links.union(loops))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    parts = F.split(F.col("node"), _SEP)
    return (labels.join(sizes, "label")
            .select(parts[0].alias("node"),
                    F.when(parts[1] == "c", "customer").otherwise("seller").alias("kind"),
                    F.split(F.col("label"), _SEP)[0].alias("component"),
                    "component_size"))
