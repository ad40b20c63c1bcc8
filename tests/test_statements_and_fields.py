"""Daily seller statements and the fields of orders, against plain-Python versions."""

from collections import defaultdict

import pandas as pd
import pytest

import bruteforce
from conftest import data_dir
from frames import assert_same
from orderlake.plans import order_fields
from orderlake.sources.tables import read_table
from orderlake.streaming import statements


def plain_statements(base):
    """Every statement, booked version by version."""
    orders = defaultdict(list)
    for r in pd.read_parquet(f"{base}/order_stream.parquet").drop_duplicates("record_id").itertuples():
        error, order = bruteforce.decode(r.data)
        if error is None:
            value = sum(p["product_price"] * p["product_qty"] for p in order["products"])
            orders[order["order_id"]].append((r.arrival_ts, r.seq, r.record_id, order["seller_id"], value))
    booked = defaultdict(lambda: [0, 0])
    for versions in orders.values():
        before = None
        for ts, _, _, seller, value in sorted(versions, key=lambda v: v[:3]):
            booked[ts.date(), seller][before is not None] += value
            if before:
                booked[ts.date(), before[0]][1] -= before[1]
            before = seller, value
    balance, rows = defaultdict(int), []
    for (day, seller), (sales, corrections) in sorted(booked.items(), key=lambda x: x[0][0]):
        balance[seller] += sales + corrections
        rows.append((day, seller, sales, corrections, balance[seller]))
    return pd.DataFrame(rows, columns=["statement_date", "seller_id", "sales", "corrections", "balance"])


def test_closed_days_stay_as_written_and_later_runs_add_the_rest(spark, tmp_path):
    base, folder = data_dir("sf0.01"), str(tmp_path)
    records, wanted = read_table(spark, base, "order_stream"), plain_statements(base)
    days = sorted(set(wanted.statement_date))
    middle = days[len(days) // 2 - 1]
    statements.add_statements(records, folder, middle)
    before = statements.read_statements(spark, folder).toPandas()
    assert_same(before, wanted[wanted.statement_date <= middle], list(before.columns))
    # A run that stopped after its first table counts for nothing.
    spark.createDataFrame([], statements.VERSIONS).write.parquet(f"{folder}/stopped/orders")
    # The next run needs only the records since.
    statements.add_statements(records.where(statements.utc_date("arrival_ts") > middle), folder)
    assert_same(statements.read_statements(spark, folder).toPandas(), wanted, list(before.columns))
    statements.add_statements(records, folder)
    assert_same(statements.read_statements(spark, folder).toPandas(), wanted, list(before.columns))


def plain_fields(value, path=""):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}[type(value)]
    yield path, kind
    if isinstance(value, dict):
        for key, below in value.items():
            yield from plain_fields(below, f"{path}.{key}" if path else key)
    if isinstance(value, list):
        for item in value:
            yield from plain_fields(item, path + "[]")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_discovered_fields(spark, scale):
    arrivals = defaultdict(list)
    for r in pd.read_parquet(f"{data_dir(scale)}/order_stream.parquet").drop_duplicates("record_id").itertuples():
        order = bruteforce.decode(r.data)[1]
        for field in set(plain_fields(order)) - {("", "object")} if order is not None else ():
            arrivals[field].append(r.arrival_ts)
    wanted = pd.DataFrame([(*f, len(ts), min(ts), max(ts)) for f, ts in arrivals.items()], columns=["path", "type", "records", "first_arrival", "last_arrival"])
    found = order_fields.discover_order_fields(spark, data_dir(scale)).toPandas()
    assert_same(found, wanted, list(wanted.columns))


def test_fields_of_odd_objects():
    fields = order_fields.fields_of
    assert fields('{"a": 5.0, "a": [1, 1e3, [null]], "B c": {"": true}}') == [
        ("B c", "object"), ("B c.", "boolean"), ("a", "array"), ("a[]", "array"), ("a[]", "integer"), ("a[]", "number"), ("a[][]", "null")]
    assert fields("{}") == [] and fields('{"\\ud800": ' + "9" * 5000 + "}") == [("?", "integer")]
    assert [fields(t) for t in (None, "", "[]", '{"a": NaN}', '{"a": 1} x', '{"a":' * 200_000)] == [None] * 6
