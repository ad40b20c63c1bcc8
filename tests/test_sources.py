"""File readers: round trips through the files the jobs write or receive.

All rows here are made up for the tests.
"""

import json
import os
import time

from pyspark.sql import functions as F

from orderlake.operators.records import transform_records
from orderlake.sources.tables import read_table


def test_transform_chain_sees_valid_orders_only(spark):
    from conftest import data_dir

    records = read_table(spark, data_dir("sf0.01"), "order_stream")
    out = transform_records(records, lambda df: df.withColumn("big", F.col("order_value") > 1000))
    counts = {r.result: r["count"] for r in out.groupBy("result").count().collect()}
    assert counts["Ok"] + counts["ProcessingFailed"] == records.count()
    assert out.where(F.col("result") == "ProcessingFailed").where(F.col("big").isNotNull()).count() == 0
