"""Daily statements of sellers that stay as they are once a day is closed.

An order books its value for its seller on the day it arrives.  When it is sent
again, the day of that arrival takes the old value back and books the new one.
So a correction never changes an earlier day.

Each run writes a folder of its own with the statements of the days since the run before
and the latest version of every order that arrived in them.  The next run needs
no older record than that.  A run that was stopped leaves a folder without the
mark of a finished write, which is ignored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.records import distinct_records, lake_orders

STATEMENTS = "statement_date date, seller_id string, sales bigint, corrections bigint, balance bigint"
VERSIONS = "order_id string, arrival_ts timestamp, seq bigint, record_id string, seller_id string, order_value bigint"
ARRIVAL = ("arrival_ts", "seq", "record_id")


def finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """The folders of all runs that were written to their end."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/*/statements/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().getParent().toString() for f in found or [])


def _written(spark: SparkSession, folder: str, part: str, schema: str) -> DataFrame:
    runs = [f"{run}/{part}" for run in finished_runs(spark, folder)]
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """All statements written so far: one row per day and seller with a booking."""
    return _written(spark, folder, "statements", STATEMENTS)


def utc_date(ts: str):
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def add_statements(records: DataFrame, folder: str, until: dt.date | None = None) -> None:
    """Closes the days of ``records`` that come after the last closed day of ``folder``, up to ``until``.

    Give ``until`` while a day still goes on; without it all days are closed.  Records
    of closed days are left out: their statements stay as written.
    ``balance`` is the seller's sum of all sales and corrections up to and including the day.
    """
    spark = records.sparkSession
    closed = read_statements(spark, folder)
    last_day = closed.agg(F.max("statement_date")).first()[0]
    if last_day is not None:
        records = records.where(utc_date("arrival_ts") > F.lit(last_day))
    if until is not None:
        records = records.where(utc_date("arrival_ts") <= F.lit(until))
    run = f"{folder}/{uuid.uuid4().hex}"
    columns = [c.split()[0] for c in VERSIONS.split(", ")]
    new = distinct_records(lake_orders(records).select(*columns)).withColumn("booked", F.lit(False))
    latest = _written(spark, folder, "orders", VERSIONS).groupBy("order_id").agg(F.max_by(F.struct(*columns[1:]), F.struct(*ARRIVAL)).alias("v"))
    before = F.lag(F.struct("seller_id", "order_value")).over(Window.partitionBy("order_id").orderBy(*ARRIVAL))
    versions = new.union(latest.select("order_id", "v.*", F.lit(True))).withColumn("before", before).where("NOT booked")
    versions.groupBy("order_id").agg(F.max_by(F.struct(*columns[1:]), F.struct(*ARRIVAL)).alias("v")).select("order_id", "v.*").write.parquet(f"{run}/orders")

    first, value, nothing = F.col("before").isNull(), F.col("order_value"), F.lit(0).cast("long")
    own = F.struct("seller_id", F.when(first, value).otherwise(nothing).alias("sales"), F.when(first, nothing).otherwise(value).alias("corrections"))
    back = F.struct("before.seller_id", nothing.alias("sales"), (-F.col("before.order_value")).alias("corrections"))
    booked = versions.select(utc_date("arrival_ts").alias("statement_date"), F.inline(F.when(first, F.array(own)).otherwise(F.array(own, back))))
    days = booked.groupBy("statement_date", "seller_id").agg(F.sum("sales").alias("sales"), F.sum("corrections").alias("corrections"))
    # What a seller had before enters the running sum as a row without a date, which sorts first.
    brought = closed.groupBy("seller_id").agg(F.sum("sales").alias("sales"), F.sum("corrections").alias("corrections"))
    running = F.sum(F.col("sales") + F.col("corrections")).over(Window.partitionBy("seller_id").orderBy(F.asc_nulls_first("statement_date")))
    rows = days.union(brought.select(F.lit(None).cast("date"), "seller_id", "sales", "corrections")).withColumn("balance", running)
    rows.where("statement_date IS NOT NULL").write.parquet(f"{run}/statements")
