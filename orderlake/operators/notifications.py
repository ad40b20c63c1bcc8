"""Bucket notifications, file-audit entries and object-event filters.

A queue message body is JSON with a ``Records`` list naming created objects.
Unnesting is a row-local explode; the keyed audit table is updated with a
merge-on-read upsert (anti-join plus union) keyed by file name.  Changes are
first reduced to one row per file name by a map-side-combining aggregate, so
redelivered notifications of one file collapse before the shuffle, and the
anti-join then meets at most one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.sizes import kb_text

LANDING_LAYER = "landing_area"


def _get(item: Column, path: str, sql_type: str) -> Column:
    return F.call_function("try_variant_get", item, F.lit(path), F.lit(sql_type))


def notification_records(messages: DataFrame) -> Column:
    """The ``Records`` list of each body as ``array<variant>``; null when absent or not JSON."""
    body = F.call_function("try_parse_json", F.col("body"))
    return F.call_function("try_variant_get", body, F.lit("$.Records"), F.lit("array<variant>"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id, keeping its earliest receipt (redeliveries carry the same body)."""
    return (messages.groupBy("message_id")
            .agg(F.min_by(F.struct("body", "receive_count"), F.col("received_at")).alias("m"),
                 F.min("received_at").alias("received_at"))
            .select("message_id", "received_at", "m.body", "m.receive_count"))


def unnest_notifications(messages: DataFrame) -> DataFrame:
    """One row per notified object: message id, 1-based position, event name, bucket,
    key, size in bytes and etag; bodies without a ``Records`` list give nothing."""
    items = messages.select("message_id", "received_at",
                            F.posexplode(notification_records(messages)).alias("pos", "item"))
    item = F.col("item")
    return items.select(
        "message_id", "received_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        _get(item, "$.eventName", "string").alias("event_name"),
        _get(item, "$.s3.bucket.name", "string").alias("bucket_name"),
        _get(item, "$.s3.object.key", "string").alias("object_key"),
        _get(item, "$.s3.object.size", "bigint").alias("size_bytes"),
        _get(item, "$.s3.object.eTag", "string").alias("etag"),
    )


def audit_entries(objects: DataFrame, layer: str = LANDING_LAYER, key: str = "object_key",
                  etag: str = "etag", size: str = "size_bytes", extra: tuple[str, ...] = ()) -> DataFrame:
    """Audit rows ``file_name, file_etag, file_size, pipeline_layer``; the bucket is not kept."""
    return objects.select(F.col(key).alias("file_name"), F.col(etag).alias("file_etag"),
                          kb_text(F.col(size)).alias("file_size"), F.lit(layer).alias("pipeline_layer"),
                          *extra)


def upsert_latest(current: DataFrame, changes: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Keyed put: each key of ``changes`` replaces the current row whole; the latest
    change by ``order_by`` wins; untouched current rows stay as they are."""
    cols = current.columns
    latest = (changes.groupBy(key)
              .agg(F.max_by(F.struct(*[c for c in cols if c != key]), F.struct(*order_by)).alias("r"))
              .select(key, "r.*"))
    kept = current.join(latest.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(latest.select(*cols))


def filter_event_pattern(events: DataFrame, sources: list[str], detail_types: list[str],
                         buckets: list[str]) -> DataFrame:
    """Events whose source, detail type and bucket name are each in an allowed list,
    compared exactly; a null detail, bucket or name never matches."""
    return events.where(F.col("source").isin(*sources) & F.col("detail_type").isin(*detail_types)
                        & F.col("detail.bucket.name").isin(*buckets))


def records_count(messages: DataFrame) -> Column:
    """Number of ``Records`` items in a body; 0 when absent or not JSON."""
    return F.coalesce(F.size(notification_records(messages)), F.lit(0)).cast("int")

