"""Order records from any streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_records(spark: SparkSession, fmt: str, options: dict[str, str] | None = None, schema: str | None = None,
                 columns: dict[str, str] | None = None) -> DataFrame:
    """A stream in the format ``fmt``, read with ``options`` (such as ``path`` or a topic).

    ``columns`` says in SQL how the source's columns become those of an order
    record, for example ``{"record_id": "concat_ws('-', topic, partition, offset)",
    "seq": "offset", "data": "CAST(value AS STRING)"}`` for a message queue.
    ``schema`` is needed for file formats.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    records = (reader.schema(schema) if schema else reader).load()
    return records.select(*[F.expr(e).alias(c) for c, e in columns.items()]) if columns else records
