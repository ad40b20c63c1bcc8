"""Column expressions that decode and check order payloads.

An order record carries its event as base64 of UTF-8 JSON.  Decoding runs in
the JVM: a strict base64 pattern, ``unbase64``, a UTF-8 check and Spark's
VARIANT parser, so every check is a plain column expression that works the
same on batch and streaming frames and stays inside Catalyst.

The lake rules, checked in this order (the first failure is the reason):

``bad_base64``     not padded standard base64 (empty text is valid base64)
``bad_utf8``       the decoded bytes are not UTF-8
``bad_json``       not JSON, or JSON that is not an object (empty text too)
``missing_key``    one of the five required keys is absent
``null_order_id``  ``order_id`` is JSON null
``bad_products``   ``products`` is null or not a list, or an item is not an
                   object whose ``product_price`` and ``product_qty`` are JSON
                   integers in int range

The serving table asks for more: every product also has the keys
``product_code`` and ``product_name``, else the reason is ``unnamed_product``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padded standard base64: groups of four, optional '=' or '==' tail.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# The five top-level keys every order event must carry.
REQUIRED_KEYS = ("order_id", "customer_id", "seller_id", "order_purchase_timestamp", "products")

# The product fields carried into typed product structs, in output order.
PRODUCT_FIELDS = ("product_code", "product_name", "product_price", "product_qty")

PRODUCT_TYPE = (
    "array<struct<product_code:string,product_name:string,product_price:int,product_qty:int>>"
)


def decode_text(data: Column) -> Column:
    """UTF-8 text of a padded-base64 column; null when either layer is invalid."""
    text = F.when(is_base64(data), F.unbase64(data).cast("string"))
    return F.when(F.call_function("is_valid_utf8", text), text)


def is_base64(data: Column) -> Column:
    """True when ``data`` is padded standard base64; false for null."""
    return F.coalesce(data.rlike(BASE64_PATTERN), F.lit(False))


def json_object(text: Column) -> Column:
    """Top-level JSON object as ``map<string,variant>``; null unless ``text`` is one object.

    Spark's parser stops after the first value, so the text is read as the first
    of two list items: anything behind the object breaks the list or adds to it.
    """
    listed = F.call_function("try_variant_get", F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(',"end"]'))),
                             F.lit("$"), F.lit("array<variant>"))
    alone = F.get(F.filter(F.array(listed), lambda items: F.size(items) == 2), F.lit(0))
    return F.call_function("try_variant_get", F.get(alone, F.lit(0)), F.lit("$"), F.lit("map<string,variant>"))


def is_json_string(v: Column) -> Column:
    return F.call_function("schema_of_variant", v) == F.lit("STRING")


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_json_string(v), F.call_function("try_variant_get", v, F.lit("$"), F.lit("string")))


def text_value(v: Column) -> Column:
    """The value as text: strings unquoted, other scalars as written; null for JSON null."""
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("string"))


def int_value(v: Column, sql_type: str = "int") -> Column:
    """The value when it is a JSON integer that fits ``sql_type``, else null."""
    return F.when(
        F.call_function("schema_of_variant", v) == F.lit("BIGINT"),
        F.call_function("try_variant_get", v, F.lit("$"), F.lit(sql_type)))


def number_value(v: Column) -> Column:
    """The value as double when it is a JSON number (integer or not), else null."""
    kind = F.call_function("schema_of_variant", v)
    return F.when(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"),
                  F.call_function("try_variant_get", v, F.lit("$"), F.lit("double")))


def int_field(item: Column, field: str, sql_type: str = "int") -> Column:
    """``item.field`` when it is a JSON integer that fits ``sql_type``, else null."""
    return int_value(F.call_function("variant_get", item, F.lit(f"$.{field}")), sql_type)


def variant_list(v: Column) -> Column:
    """The value as ``array<variant>`` when it is a JSON list, else null."""
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>"))


def items_are_valued(items: Column, sql_type: str = "int") -> Column:
    """True when every item is an object with integer price and quantity in range."""
    return F.coalesce(
        F.forall(items, lambda x: int_field(x, "product_price", sql_type).isNotNull()
                 & int_field(x, "product_qty", sql_type).isNotNull()),
        F.lit(False))


def items_are_named(items: Column) -> Column:
    """True when every item has the keys ``product_code`` and ``product_name``; their values may be null."""
    has = lambda item, key: F.call_function("variant_get", item, F.lit(f"$.{key}"), F.lit("variant")).isNotNull()
    return F.forall(items, lambda item: has(item, "product_code") & has(item, "product_name"))


def typed_products(items: Column, sql_type: str = "int") -> Column:
    """Typed product structs in list order; other item keys are dropped."""
    return F.transform(items, lambda x: F.struct(
        F.call_function("try_variant_get", x, F.lit("$.product_code"), F.lit("string")).alias("product_code"),
        F.call_function("try_variant_get", x, F.lit("$.product_name"), F.lit("string")).alias("product_name"),
        int_field(x, "product_price", sql_type).alias("product_price"),
        int_field(x, "product_qty", sql_type).alias("product_qty"),
    ))


def order_value(products: Column) -> Column:
    """Sum of price x quantity over a product array as bigint; 0 for an empty list."""
    return F.aggregate(
        products, F.lit(0).cast("bigint"),
        lambda acc, p: acc + p["product_price"].cast("bigint") * p["product_qty"].cast("bigint"))


def lake_error(data: Column, text: Column, obj: Column, items: Column) -> Column:
    """First failing lake rule for a record, or null when it passes every rule."""
    has_all = F.lit(True)
    for key in REQUIRED_KEYS:
        has_all = has_all & F.map_contains_key(obj, key)
    return (
        F.when(~is_base64(data), F.lit("bad_base64"))
        .when(text.isNull(), F.lit("bad_utf8"))
        .when(obj.isNull(), F.lit("bad_json"))
        .when(~has_all, F.lit("missing_key"))
        .when(F.call_function("is_variant_null", obj["order_id"]), F.lit("null_order_id"))
        .when(items.isNull() | ~items_are_valued(items), F.lit("bad_products"))
    )
