"""Which fields and types the order stream carries, and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.payload import decode_text
from orderlake.operators.records import distinct_records
from orderlake.sources.tables import read_table

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}
SHAPE = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())]))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def fields_of(text: str | None) -> list[tuple[str, str]] | None:
    """Each path of a JSON object with its types, sorted; null for anything else.

    Keys are joined by ``.`` and ``[]`` stands for the items of a list.  Objects nested
    deeper than Python's parser goes (thousands of levels) count as no JSON.
    """
    try:
        top = json.loads(text or "", parse_int=lambda _: 0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found, objects = set(), [("", top)]
    while objects:
        prefix, fields = objects.pop()
        values = [(prefix + key, value) for key, value in fields.items()]
        while values:
            path, value = values.pop()
            found.add((path.encode("utf-8", "replace").decode(), TYPES[type(value)]))
            if isinstance(value, list):
                values.extend((path + "[]", item) for item in value)
            elif isinstance(value, dict):
                objects.append((path + ".", value))
    return sorted(found)


def discover_order_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every path and type in the stream's orders, with the records that hold it and their first and last arrival.

    A replayed record counts once.  Orders come in few shapes, so records are counted by
    their whole shape first and only the shapes are taken apart.
    """
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fields_of(text.as_py()) for text in batch["text"]]
            rows = [shape and [{"path": p, "type": t} for p, t in shape] for shape in found]
            yield pa.RecordBatch.from_pydict({"arrival_ts": batch["arrival_ts"], "shape": pa.array(rows, SHAPE)})

    records = distinct_records(read_table(spark, base, "order_stream").select("record_id", "arrival_ts", "data"))
    shaped = records.select("arrival_ts", decode_text(F.col("data")).alias("text")).mapInArrow(
        shapes, "arrival_ts timestamp, shape array<struct<path: string, type: string>>")
    counted = shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
    return counted.select("n", "first", "last", F.inline("shape")).groupBy("path", "type").agg(
        F.sum("n").alias("records"), F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
