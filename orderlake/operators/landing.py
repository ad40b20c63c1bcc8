"""Landing lake: order objects, their parsed orders and hour-keyed staging lines.

A landing object holds one or more landed orders written back to back.  The
transforms here are row-local (split, parse, explode, derive keys), so they
pipeline with no shuffle and run unchanged on a file stream of new objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import payload as P
from orderlake.functions.concat_json import split_objects
from orderlake.functions.timeparse import with_time_partitions

ORDER_PREFIX = "orders/"
ERROR_PREFIX = "order-errors/"

STAGING_COLUMNS = (
    "order_id", "customer_id", "seller_id", "product_code", "product_name", "product_price",
    "product_qty", "order_value", "order_purchase_timestamp",
)
HOUR_KEYS = ("order_purchase_year", "order_purchase_month", "order_purchase_day", "order_purchase_hour")


def order_objects(objects: DataFrame) -> DataFrame:
    """Only the objects under the orders prefix (the error prefix is not orders)."""
    return objects.where(F.col("object_key").startswith(ORDER_PREFIX))


def landed_fragments(objects: DataFrame, keep: tuple[str, ...] = ("last_modified",)) -> DataFrame:
    """One row per top-level object or trailing fragment: ``object_key, position, raw``
    plus ``obj`` (the parsed object, null when the fragment is not a JSON object)."""
    split = objects.select("object_key", *keep,
                           F.posexplode(split_objects(F.col("body"))).alias("pos", "raw"))
    parsed = split.select("object_key", (F.col("pos") + 1).cast("int").alias("position"), *keep, "raw",
                          P.json_object(F.col("raw")).alias("obj"))
    # The parsed object leaves through a one-row generator, so later filters on
    # ``obj`` are not pushed beneath the parse and evaluated by parsing again;
    # the other columns pass beside it and stay prunable.
    passthrough = [c for c in parsed.columns if c != "obj"]
    return parsed.select(*passthrough, F.inline(F.array(F.struct("obj"))))


def landed_orders(fragments: DataFrame, sql_type: str = "int") -> DataFrame:
    """Parsed landing orders with a rejection reason.

    ``reason`` is null for a kept object, ``bad_json`` for a cut or unparsable
    fragment, and else names the first field that is not an integer of
    ``sql_type``: ``product_price`` or ``product_qty`` in any product, then
    ``order_value``.  ``items`` is the product list (null when absent or not a list).
    """
    obj = F.col("obj")
    items = P.variant_list(obj["products"])
    stored = P.int_value(obj["order_value"], sql_type)
    wrong = lambda field: F.exists(items, lambda item: P.int_field(item, field, sql_type).isNull())
    reason = (F.when(obj.isNull(), F.lit("bad_json"))
              .when(wrong("product_price"), F.lit("product_price"))
              .when(wrong("product_qty"), F.lit("product_qty"))
              .when(stored.isNull(), F.lit("order_value")))
    return fragments.select(
        "*",
        *[P.text_value(obj[k]).alias(k) for k in ("order_id", "customer_id", "seller_id",
                                                  "order_purchase_timestamp")],
        stored.alias("order_value"), items.alias("items"), reason.alias("reason"))


def checked_orders(objects: DataFrame, sql_type: str = "int") -> DataFrame:
    """Every parsed order of the objects with its typed products, its place and the reason that keeps it from staging.

    Cut or unparsable fragments are left out; they count in ``position``.
    """
    orders = landed_orders(landed_fragments(order_objects(objects)), sql_type)
    return orders.where("reason IS NULL OR reason <> 'bad_json'").select(
        "object_key", "position", "reason", F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"), "order_id", "customer_id", "seller_id",
        "order_value", "order_purchase_timestamp", P.typed_products(F.col("items"), sql_type).alias("products"))


def order_lines(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Checked orders without a reason, flattened to one row per product, with UTC hour keys.

    Repeats and copies are kept; an order with an empty or missing list gives no line.
    """
    lines = orders.where("reason IS NULL").select("order_id", "customer_id", "seller_id", "order_value", "order_purchase_timestamp", *keep,
                                                  F.inline("products"))
    return with_time_partitions(lines.select(*STAGING_COLUMNS, *keep))


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Checked orders that cannot be staged, with object key, position, reason and text."""
    return orders.where("reason IS NOT NULL").select("object_key", "position", "reason", "raw")


def staging_lines(objects: DataFrame, sql_type: str = "int") -> DataFrame:
    """The staging lines of landing objects.  Measures are ``sql_type`` (``int``, or ``bigint`` to keep values beyond int range)."""
    return order_lines(checked_orders(objects, sql_type))


def failure_records(objects: DataFrame) -> DataFrame:
    """One row per line of the delivery-failure objects that is a JSON object: its place, the
    time it was written, ``obj`` (the object) and ``raw_data`` (the record that was not delivered, as text)."""
    failures = objects.where(F.col("object_key").startswith(ERROR_PREFIX))
    lines = failures.select("object_key", "last_modified", F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "line"))
    parsed = lines.select("object_key", (F.col("pos") + 1).cast("int").alias("position"), "last_modified", P.json_object(F.col("line")).alias("obj"))
    return parsed.where("obj IS NOT NULL").withColumn("raw_data", P.text_value(F.col("obj")["rawData"]))
