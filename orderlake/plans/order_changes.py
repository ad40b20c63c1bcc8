"""Reports on how orders change from version to version, and where their copies disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import records as R
from orderlake.sources.tables import read_table


def order_line_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each version of an order changes, per seller and product, against the version before.

    Each version books its products when it arrives, and the next one takes them back;
    what is left of a sum is a change.  So a product that was dropped gives a
    row with its amounts taken back, and the sum of an order's changes up to any version equals
    that version's totals.
    """
    versions = R.distinct_records(R.lake_orders(read_table(spark, base, "order_stream"))
                                  .select("order_id", "record_id", "seq", "seller_id", "products"))
    by_order = Window.partitionBy("order_id").orderBy("seq", "record_id")
    version = F.struct("seq", "record_id")
    followed = versions.select("*", F.lead(version).over(by_order).alias("next"))
    booked = followed.select("order_id", "seller_id", "products", F.explode(F.array(
        F.struct(version.alias("version"), F.lit(1).alias("sign")), F.struct(F.col("next").alias("version"), F.lit(-1).alias("sign")))).alias("booking"))
    lines = booked.where("booking.version IS NOT NULL").select("order_id", "booking.version", "booking.sign", "seller_id", F.inline("products"))
    units = F.col("sign") * F.col("product_qty").cast("long")
    changes = lines.groupBy("order_id", "version", "seller_id", "product_code").agg(
        F.sum(units).alias("units_change"), F.sum(units * F.col("product_price")).alias("revenue_change"))
    return changes.where("units_change <> 0 OR revenue_change <> 0").select(
        "order_id", "version.record_id", "version.seq", "seller_id", "product_code", "units_change", "revenue_change")


def reconcile_serving_and_lake(spark: SparkSession, base: str) -> DataFrame:
    """Orders that the serving table shows in an older version than the lake, or not at all.

    The lake accepts orders whose products lack a code or a name; serving does not.  Both
    show the latest version that they accept, and both are found in one aggregation by order.
    """
    decoded = R.decode_records(read_table(spark, base, "order_stream"), serving=True)
    shown = F.struct("record_id", "seq", F.col("order_value").alias("value"))

    def latest(error: str):
        return F.max_by(shown, F.when(F.col(error).isNull(), F.struct("seq", "record_id")))

    per_order = decoded.groupBy("order_id").agg(latest("error").alias("lake"), latest("serving_error").alias("served"))
    return per_order.where("lake IS NOT NULL AND NOT lake.record_id <=> served.record_id").select(
        "order_id", *[F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in ("lake", "served") for field in ("record_id", "seq", "value")])
