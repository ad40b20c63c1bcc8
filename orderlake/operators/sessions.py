"""Sessions: consecutive events of one key separated by short gaps.

Sorting every event of a key in one window partition would put a key that
holds a large share of all events into one task.  :func:`sessionize` orders
events only within (key, time bucket) partitions and stitches buckets
together through one summary row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600,
               tie: str | None = None) -> DataFrame:
    """Adds ``session``: the 1-based number of the event's session within its key,
    where a gap of more than ``gap_seconds`` to the previous event starts a new one.

    Ordering a key's events is split by time bucket, so a key holding a large
    share of all events is spread over many (key, bucket) window partitions.
    Only one summary row per (key, bucket) - its last time and its number of
    session starts - is ordered per key, and that count is bounded by the time
    span, not by the number of events.
    """
    order = [ts] + ([tie] if tie else [])
    bucket = F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))
    events = events.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    events = events.withColumn("_prev", F.lag(ts).over(in_bucket))
    # The last event of the nearest earlier non-empty bucket precedes each bucket's first event.
    summary = events.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_before", F.lag("_last").over(by_bucket))
    events = events.join(summary.select(key, "_bucket", "_before"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    gap_us = F.unix_micros(ts) - F.unix_micros(prev)
    events = events.withColumn("_start", F.when(prev.isNull() | (gap_us > gap_seconds * 1_000_000), 1).otherwise(0))
    # Session number = starts in earlier buckets + running starts within the bucket.
    starts = events.groupBy(key, "_bucket").agg(F.sum("_start").alias("_n"))
    starts = starts.withColumn("_offset", F.sum("_n").over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    events = events.join(starts.select(key, "_bucket", "_offset"), [key, "_bucket"])
    running = F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("session", F.coalesce(F.col("_offset"), F.lit(0)) + running)
            .drop("_bucket", "_prev", "_before", "_start", "_offset"))
