"""Purchase-time parsing and UTC calendar keys.

Order timestamps are strings: ``YYYY-MM-DD HH:MM:SS`` (UTC) or ISO-8601 with
``T``, an optional fraction and an optional ``Z`` or ``+HH:MM`` offset.  A
strict pattern guards Spark's lenient string cast, and a missing zone is made
explicit before the cast, so the instant never depends on the session time
zone.  Calendar keys come from epoch arithmetic for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted purchase-time shapes: plain UTC, or ISO-8601 with 'T', fraction and zone.
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}"
    r"|T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?)\z"
)
_HAS_ZONE = r"(?:Z|[+-]\d{2}:\d{2})\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Instant of a purchase-time string; null when it is not one of the accepted shapes."""
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def epoch_seconds(ts: Column) -> Column:
    return F.call_function("unix_seconds", ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.call_function("date_from_unix_date", F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return F.pmod(F.floor(epoch_seconds(ts) / 3600), F.lit(24)).cast("int")


def truncate_seconds(ts: Column, seconds: int) -> Column:
    """Instant rounded down to a multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / seconds) * seconds)


def hour_start(ts: Column) -> Column:
    return truncate_seconds(ts, 3600)


def minute_start(ts: Column) -> Column:
    return truncate_seconds(ts, 60)


def with_time_partitions(df, text_col: str = "order_purchase_timestamp", prefix: str = "order_purchase"):
    """Adds integer ``<prefix>_year/_month/_day/_hour`` read as UTC from one parse."""
    ts = parse_utc_timestamp(F.col(text_col))
    day = utc_date(ts)
    return df.select(
        "*",
        F.year(day).alias(f"{prefix}_year"),
        F.month(day).alias(f"{prefix}_month"),
        F.dayofmonth(day).alias(f"{prefix}_day"),
        utc_hour(ts).alias(f"{prefix}_hour"),
    )
