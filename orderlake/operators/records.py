"""Order records: decode, check, resolve to current orders, expand to lines.

These are the shared building blocks of every order-stream report.  Each
works on batch and streaming frames; only :func:`current_orders` and
:func:`distinct_records` shuffle, keyed by order id and record id.  Both are
aggregates that combine map-side first, so an order with very many versions
or a record replayed very often reaches the shuffle as one row per task, and
a seller holding a large share of the stream is not a shuffle key at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import payload as P
from orderlake.functions.timeparse import parse_utc_timestamp

ORDER_FIELDS = ("order_id", "customer_id", "seller_id", "order_purchase_timestamp")


def decode_records(records: DataFrame, data: str = "data", sql_type: str = "int",
                   as_sent: bool = False, only_strings: bool = False, serving: bool = False) -> DataFrame:
    """Adds the decoded order to each record, row by row (replays are not removed).

    With ``as_sent`` there is also ``sent``, the parsed object with the types its
    values had in the payload.  With ``serving`` there is ``serving_error``, the first
    failing rule of the serving table or null.

    Added columns: ``error`` (first failing lake rule or null), ``status``
    (``ok``/``error``), the four order fields as text (a numeric id keeps its
    digits; with ``only_strings`` it is null),
    ``n_products`` (list length when ``products`` is a list), typed
    ``products`` and ``order_value`` (set only for lake-valid records).
    """
    staged = (
        records
        .select("*", P.decode_text(F.col(data)).alias("_text"))
        .select("*", P.json_object(F.col("_text")).alias("_obj"))
        .select("*", P.variant_list(F.col("_obj")["products"]).alias("_items"))
    )
    error = P.lake_error(F.col(data), F.col("_text"), F.col("_obj"), F.col("_items"))
    staged = staged.select("*", error.alias("error"))
    products = F.when(F.col("error").isNull(), P.typed_products(F.col("_items"), sql_type))
    text = P.string_value if only_strings else P.text_value
    fields = [text(F.col("_obj")[k]).alias(k) for k in ORDER_FIELDS]
    decoded = F.struct(
        F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.col("error"),
        *fields,
        F.when(F.col("_items").isNotNull(), F.size(F.col("_items"))).cast("int").alias("n_products"),
        products.alias("products"),
        *([F.col("_obj").alias("sent")] if as_sent else []),
        *([F.when(F.col("error").isNotNull(), F.col("error")).when(~P.items_are_named(F.col("_items")), F.lit("unnamed_product"))
           .alias("serving_error")] if serving else []),
    )
    # The decoded values leave through a one-row generator while the record's
    # own columns pass beside it.  A later filter on a decoded column (error,
    # order id, ...) then stays above the generator: pushed beneath the
    # projections, Catalyst would inline and re-run the whole decoding for
    # every reference to it.  Pass-through columns remain prunable, so a scan
    # still reads only the columns a query uses.
    out = staged.select(*[F.col(c) for c in records.columns], F.inline(F.array(decoded)))
    return out.withColumn("order_value", P.order_value(F.col("products")))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``; replays are exact copies, so any copy will do."""
    return records.dropDuplicates(["record_id"])


def lake_orders(records: DataFrame) -> DataFrame:
    """Lake-valid decoded records (replays still present)."""
    return decode_records(records).where(F.col("error").isNull())


def with_purchase_ts(orders: DataFrame) -> DataFrame:
    return orders.withColumn("purchase_ts", parse_utc_timestamp(F.col("order_purchase_timestamp")))


def valid_seq() -> Column:
    """``seq`` of a lake-valid record, null otherwise: an ordering key that makes
    ``max_by``/``min_by`` skip invalid records."""
    return F.when(F.col("error").isNull(), F.col("seq"))


def current_orders(records: DataFrame) -> DataFrame:
    """One row per order id: the lake-valid record with the highest ``seq``.

    Each column has its own ``max_by``, so the optimizer drops those that a
    report does not use and a count of orders never moves their products.
    Replays share ``record_id`` and ``seq`` and are equal in every column, so
    ``max_by`` over ``seq`` needs no prior de-duplication; ``versions`` counts
    distinct valid record ids.  Two shuffles, by (order id, record id) for the
    distinct count and then by order id; each side combines map-side first, so
    replays and many versions of one order collapse before they move.  Validity is
    applied inside the aggregates rather than as a filter, so the optimizer
    cannot push a filter below the decoding and evaluate it twice.
    """
    decoded = decode_records(records)
    keep = ["record_id", "arrival_ts", "customer_id", "seller_id",
            "order_purchase_timestamp", "n_products", "products", "order_value"]
    latest = [F.max_by(c, valid_seq()).alias(c) for c in keep]
    versions = F.count_distinct(F.when(F.col("error").isNull(), F.col("record_id")))
    # Filter on the aggregate's output only: a filter on the grouping key would
    # be pushed down to the scan and decode every payload a second time.
    resolved = (decoded.groupBy("order_id").agg(F.max(valid_seq()).alias("seq"), *latest, versions.alias("versions"))
                .where(F.col("seq").isNotNull()))
    return with_purchase_ts(resolved)


def order_lines(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per product of each order, repeats kept; empty lists give no row.

    Adds ``line_revenue = price * qty`` as bigint.
    """
    base = ["order_id", "customer_id", "seller_id", "purchase_ts", *keep]
    return (orders.select(*base, F.inline(F.col("products")))
            .withColumn("line_revenue",
                        F.col("product_price").cast("bigint") * F.col("product_qty").cast("bigint")))


def transform_records(records: DataFrame, *processors) -> DataFrame:
    """The in-flight transform chain: decode, apply each processor (a function from
    DataFrame to DataFrame) to the lake-valid orders, and keep failed records apart.

    Returns the decoded frame with ``result`` = ``Ok`` for records that passed
    and ``ProcessingFailed`` for the rest; processors see only valid orders.
    """
    decoded = decode_records(records)
    valid = decoded.where(F.col("error").isNull())
    for processor in processors:
        valid = valid.transform(processor)
    failed = decoded.where(F.col("error").isNotNull())
    return (valid.withColumn("result", F.lit("Ok"))
            .unionByName(failed.withColumn("result", F.lit("ProcessingFailed")), allowMissingColumns=True))
