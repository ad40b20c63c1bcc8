"""File-audit and notification reports: what was delivered, notified and audited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.sizes import kb_text
from orderlake.operators import notifications as N
from orderlake.session import work_dir
from orderlake.sources.tables import FILE_AUDIT_SCHEMA, read_table, stream_table
from orderlake.streaming.runner import batch_folder_writer, read_batches, run_available

# Event pattern that starts the warehouse workflow: the object store's event
# source, the object-created event type and the staging bucket name.
OBJECT_STORE_SOURCE = "aws.s3"
OBJECT_CREATED = "Object Created"
STAGING_BUCKET = "orders-staging-area"


def unnest_notifications(spark: SparkSession, base: str) -> DataFrame:
    """One row per object named in each distinct queue message."""
    messages = N.distinct_messages(read_table(spark, base, "bucket_notifications"))
    return N.unnest_notifications(messages).drop("received_at")


def notified_audit_entries(messages: DataFrame) -> DataFrame:
    """Audit entries from notifications, ordered for a keyed put by receipt time and position."""
    items = N.unnest_notifications(messages).where(F.col("object_key").isNotNull())
    return N.audit_entries(items, extra=("message_id", "received_at", "position"))


AUDIT_CHANGE_SCHEMA = ("file_name string, file_etag string, file_size string, pipeline_layer string, "
                       "message_id string, received_at timestamp, position int")


def audit_landing(spark: SparkSession, base: str) -> DataFrame:
    """The file-audit table after putting one entry per notified landing object.

    Queue messages are followed as a checkpointed stream; each micro-batch
    appends its audit entries to a change log (one replay-safe folder per
    batch).  The table is the existing audit rows with every notified name
    replaced whole by its latest notice, received last; replaying the same
    messages only repeats entries that are already there, so nothing changes.
    """
    root = work_dir(spark, "audit_landing")
    record_notified_objects(stream_table(spark, base, "bucket_notifications"), f"{root}/changes",
                            f"{root}/_checkpoint")
    return audit_table(spark, read_table(spark, base, "file_audit"), f"{root}/changes")


def record_notified_objects(messages: DataFrame, changes: str, checkpoint: str) -> None:
    """Appends the audit entries of newly arrived messages to the change log at ``changes``."""
    entries = notified_audit_entries(messages)
    run_available(entries.writeStream.foreachBatch(batch_folder_writer(changes)), checkpoint)


def audit_table(spark: SparkSession, current: DataFrame, changes: str) -> DataFrame:
    """The keyed audit table: ``current`` with each logged name replaced by its latest entry.

    A message counts from its first receipt, so one delivered again does not
    replace what newer messages said.
    """
    logged = read_batches(spark, changes, AUDIT_CHANGE_SCHEMA)
    first = logged.groupBy("message_id").agg(F.min("received_at").alias("received_at"))
    logged = logged.drop("received_at").join(first, "message_id")
    return N.upsert_latest(current, logged, "file_name", ["received_at", "position"])


def audit_from_object_listing(spark: SparkSession, base: str) -> DataFrame:
    """Audit entries for every object of a landing-bucket listing.

    The listing is followed as a checkpointed stream, so each run audits only
    objects listed since the last one; the result is every entry committed.
    """
    root = work_dir(spark, "audit_from_object_listing")
    entries = N.audit_entries(stream_table(spark, base, "landing_objects"))
    run_available(entries.writeStream.format("parquet"), f"{root}/_checkpoint", path=f"{root}/audit")
    return spark.read.schema(FILE_AUDIT_SCHEMA).parquet(f"{root}/audit")


def audit_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Objects never audited, and landing audit rows whose object is gone."""
    objects = read_table(spark, base, "landing_objects").select(
        F.col("object_key").alias("file_name"), "size_bytes")
    audit = read_table(spark, base, "file_audit").select("file_name", "pipeline_layer")
    not_audited = objects.join(audit, "file_name", "left_anti").select(
        "file_name", F.lit("not_audited").alias("gap"), "size_bytes")
    no_object = (audit.where(F.col("pipeline_layer") == N.LANDING_LAYER)
                 .join(objects, "file_name", "left_anti")
                 .select("file_name", F.lit("no_object").alias("gap"),
                         F.lit(None).cast("bigint").alias("size_bytes")))
    return not_audited.unionByName(no_object)


def audit_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Audited objects whose recorded etag or size text no longer matches the object."""
    objects = read_table(spark, base, "landing_objects").select(
        F.col("object_key").alias("file_name"), F.col("etag").alias("object_etag"),
        kb_text(F.col("size_bytes")).alias("object_size"))
    audit = read_table(spark, base, "file_audit").select(
        "file_name", F.col("file_etag").alias("recorded_etag"), F.col("file_size").alias("recorded_size"))
    pairs = objects.join(audit, "file_name")
    differs = (~F.col("recorded_etag").eqNullSafe(F.col("object_etag"))
               | ~F.col("recorded_size").eqNullSafe(F.col("object_size")))
    return pairs.where(differs).select("file_name", "recorded_etag", "object_etag", "recorded_size",
                                       "object_size")


def notification_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Objects never notified, and notified keys with no such object."""
    items = N.unnest_notifications(read_table(spark, base, "bucket_notifications"))
    notified = (items.where(F.col("object_key").isNotNull()).groupBy("object_key")
                .agg(F.count_distinct("message_id").alias("notices")))
    objects = read_table(spark, base, "landing_objects").select("object_key")
    not_notified = objects.join(notified, "object_key", "left_anti").select(
        "object_key", F.lit("not_notified").alias("gap"), F.lit(0).cast("bigint").alias("notices"))
    no_object = notified.join(objects, "object_key", "left_anti").select(
        "object_key", F.lit("no_object").alias("gap"), "notices")
    return not_notified.unionByName(no_object)


def redelivered_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Queue messages delivered more than once, with first and last receipt."""
    messages = read_table(spark, base, "bucket_notifications")
    return (messages.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
                 F.max("receive_count").alias("max_receive_count"),
                 F.max(N.records_count(messages)).alias("items"))
            .where(F.col("deliveries") >= 2))


def match_staging_object_events(spark: SparkSession, base: str) -> DataFrame:
    """Object-created events of the staging bucket from the object store: the ones
    that start the warehouse workflow."""
    events = N.filter_event_pattern(read_table(spark, base, "bus_events"), [OBJECT_STORE_SOURCE],
                                    [OBJECT_CREATED], [STAGING_BUCKET])
    return events.select("event_id", "event_time", F.col("detail.object.key").alias("object_key"))
