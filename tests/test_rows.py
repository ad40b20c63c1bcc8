"""Small hand-built inputs: golden orders, broken records, sizes, reruns and restarts.

All rows here are made up for the tests.
"""

import base64
import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.functions.sizes import kb_text
from orderlake.plans import order_reports, stream_records

GOLDEN = [
    {"order_id": "o1", "customer_id": "c1", "seller_id": "s1", "products": [
        {"product_code": "P1", "product_name": "pen", "product_price": 10, "product_qty": 2},
        {"product_code": "P2", "product_name": "book", "product_price": 25, "product_qty": 3}],
     "order_purchase_timestamp": "2023-04-09 13:45:10"},
    {"order_id": "o2", "customer_id": "c2", "seller_id": "s1", "products": [
        {"product_code": "P3", "product_name": "lamp", "product_price": 40, "product_qty": 1}],
     "order_purchase_timestamp": "2023-12-31 23:59:59"},
    {"order_id": "o3", "customer_id": "c1", "seller_id": "s2", "products": [],
     "order_purchase_timestamp": "2024-01-01 00:00:00"},
    {"order_id": "007", "customer_id": "c3", "seller_id": "s2", "products": [
        {"product_code": "P4", "product_name": "café }{", "product_price": 5, "product_qty": 1},
        {"product_code": "P4", "product_name": "café }{", "product_price": 5, "product_qty": 1}],
     "order_purchase_timestamp": "2024-02-29 00:00:00"},
    {"order_id": "o1", "customer_id": "c1", "seller_id": "s1", "products": [
        {"product_code": "P1", "product_name": "pen", "product_price": 10, "product_qty": 1}],
     "order_purchase_timestamp": "2023-04-09 13:45:10"},
]


def _b64(obj_or_text):
    text = obj_or_text if isinstance(obj_or_text, str) else json.dumps(obj_or_text, ensure_ascii=False)
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def _stream_rows(payloads, start_seq=1):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return [dict(record_id=f"r{start_seq + i}", seq=start_seq + i, shard_id="shardId-000000000000",
                 partition_key="k", arrival_ts=t0 + dt.timedelta(minutes=i), data=p)
            for i, p in enumerate(payloads)]


def _write_table(folder, name, rows, schema, part="part-0"):
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(path, f"{part}.parquet"))


STREAM_SCHEMA = pa.schema([("record_id", pa.string()), ("seq", pa.int64()), ("shard_id", pa.string()),
                           ("partition_key", pa.string()), ("arrival_ts", pa.timestamp("us", tz="UTC")),
                           ("data", pa.string())])


@pytest.fixture
def golden_base(tmp_path):
    rows = _stream_rows([_b64(o) for o in GOLDEN])
    rows.append(dict(rows[0]))  # an exact replay of the first record
    _write_table(str(tmp_path), "order_stream", rows, STREAM_SCHEMA)
    return str(tmp_path)


def test_golden_current_orders(spark, golden_base):
    cur = {r.order_id: r for r in stream_records.current_orders(spark, golden_base).collect()}
    assert set(cur) == {"o1", "o2", "o3", "007"}
    assert cur["o1"].order_value == 10 and cur["o1"].versions == 2 and cur["o1"].n_products == 1
    assert cur["o2"].order_value == 40 and cur["o3"].order_value == 0
    assert cur["007"].order_value == 10


def test_golden_hourly_revenue(spark, golden_base):
    rows = order_reports.hourly_revenue(spark, golden_base).collect()
    assert sum(r.revenue for r in rows) == 10 + 40 + 10
    assert sum(r.lines for r in rows) == 4


def test_text_around_a_payload_is_an_error(spark, tmp_path):
    good = base64.b64decode(_b64(GOLDEN[1])).decode()
    payloads = [_b64(GOLDEN[1]) + "\n", *(base64.b64encode(t.encode()).decode() for t in (good + " x", good + good))]
    _write_table(str(tmp_path), "order_stream", _stream_rows(payloads), STREAM_SCHEMA)
    got = {r.record_id: r.error for r in stream_records.decode_order_records(spark, str(tmp_path)).collect()}
    assert got == {"r1": "bad_base64", "r2": "bad_json", "r3": "bad_json"}


def test_transform_results_keep_the_types_sent(spark, tmp_path):
    item = {"product_code": 17, "product_name": None, "product_price": 3, "product_qty": 2}
    order = dict(GOLDEN[1], order_id=8, customer_id=5, seller_id=None, products=[item])
    _write_table(str(tmp_path), "order_stream", _stream_rows([_b64(order)]), STREAM_SCHEMA)
    (row,) = stream_records.encode_transform_results(spark, str(tmp_path)).collect()
    assert row.result == "Ok" and json.loads(base64.b64decode(row.data)) == dict(order, order_value=6)


def test_long_chain_is_one_component(spark):
    from orderlake.operators.graph import connected_components

    ids = [i * 391 % 1024 for i in range(1024)]  # a chain in shuffled order
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    found = connected_components(edges).collect()
    assert len(found) == 1024 and {r.label for r in found} == {0}


def test_redelivered_message_does_not_replace_newer_entry(spark, tmp_path):
    import datetime as dt

    from orderlake.plans import audit_reports

    rows = [("f", etag, "1.0", "landing_area", message, dt.datetime(2026, 5, 4, hour), 1)
            for message, etag, hour in (("A", "a", 1), ("B", "b", 2), ("A", "a", 3))]
    spark.createDataFrame(rows, audit_reports.AUDIT_CHANGE_SCHEMA).write.parquet(f"{tmp_path}/log/batch_id=0")
    current = spark.createDataFrame([], "file_name string, file_etag string, file_size string, pipeline_layer string")
    (row,) = audit_reports.audit_table(spark, current, f"{tmp_path}/log").collect()
    assert row.file_etag == "b"


def test_broken_records_get_first_failing_reason(spark, tmp_path):
    good = GOLDEN[1]
    payloads = [
        "!!!not base64",
        base64.b64encode(b"\xff\xfe").decode(),
        _b64("{\"order_id\": \"x\""),
        _b64([1, 2]),
        "",
        _b64({k: v for k, v in good.items() if k != "seller_id"}),
        _b64(dict(good, order_id=None)),
        _b64(dict(good, products=None)),
        _b64(dict(good, products=[{"product_price": 19.99, "product_qty": 1}])),
        _b64(dict(good, products=[{"product_price": 2_147_483_648, "product_qty": 1}])),
        _b64(dict(good, seller_id=None)),
        _b64(dict(good, order_value=999, extra="x")),
        _b64(dict(good, products=[{"product_price": 2_000_000_000, "product_qty": 2}])),
    ]
    _write_table(str(tmp_path), "order_stream", _stream_rows(payloads), STREAM_SCHEMA)
    got = {r.record_id: r for r in stream_records.decode_order_records(spark, str(tmp_path)).collect()}
    reasons = [got[f"r{i + 1}"].error for i in range(len(payloads))]
    assert reasons == ["bad_base64", "bad_utf8", "bad_json", "bad_json", "bad_json", "missing_key",
                       "null_order_id", "bad_products", "bad_products", "bad_products", None, None, None]
    cur = {r.record_id: r for r in stream_records.current_orders(spark, str(tmp_path)).collect()}
    assert cur["r13"].order_value == 4_000_000_000


def test_kb_text(spark):
    df = spark.createDataFrame([(0,), (1,), (544,), (1234,), (2000,), (10 ** 10,), (None,)], "n bigint")
    got = [r.t for r in df.select(kb_text(F.col("n")).alias("t")).collect()]
    assert got == ["0.0", "0.001", "0.544", "1.234", "2.0", "10000000.0", None]


OBJECT_SCHEMA = pa.schema([("object_key", pa.string()), ("etag", pa.string()), ("size_bytes", pa.int64()),
                           ("last_modified", pa.timestamp("us", tz="UTC")), ("body", pa.string())])


def _landing_rows(prefix, orders, cut_tail=""):
    body = "".join(json.dumps(dict(o, order_value=7), ensure_ascii=False) for o in orders) + cut_tail
    return dict(object_key=f"orders/order_id_{prefix}file", etag="e", size_bytes=len(body.encode()),
                last_modified=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), body=body)


def test_stream_dedup_keeps_state_across_runs(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = _stream_rows([_b64(o) for o in GOLDEN[:3]])
    _write_table(src, "order_stream", rows, STREAM_SCHEMA)
    from orderlake.sources.tables import stream_table
    from orderlake.streaming.runner import run_available
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        unique = stream_table(spark, src, "order_stream").dropDuplicates(["record_id"])
        run_available(unique.writeStream.format("parquet"), ck, path=out)
        return sorted(r.record_id for r in spark.read.parquet(out).collect())

    assert run() == ["r1", "r2", "r3"]
    later = [dict(rows[0])] + _stream_rows([_b64(GOLDEN[3])], start_seq=4)
    _write_table(src, "order_stream", later, STREAM_SCHEMA, part="part-1")
    assert run() == ["r1", "r2", "r3", "r4"]


def test_sketches_within_bounds(spark):
    from conftest import data_dir
    from orderlake.plans import sketches
    import bruteforce

    base = data_dir("sf0.01")
    cur = bruteforce.current_orders(base)
    est = sketches.approx_distinct_customers(spark, base).toPandas()
    c = cur[cur.purchase_ts.notna() & cur.customer_id.notna()].copy()
    c["d"] = c.purchase_ts.map(lambda t: t.date())
    exact = c.groupby(["d", c.seller_id.fillna("\x00NULL")]).customer_id.nunique()
    assert len(est) == len(exact)
    for r in est.itertuples(index=False):
        e = exact[(r.purchase_date, r.seller_id if r.seller_id is not None else "\x00NULL")]
        assert abs(r.customers_est - e) <= max(2, 0.05 * e)
    q = sketches.approx_order_value_quantiles(spark, base).toPandas()
    for r in q.itertuples(index=False):
        vals = cur[cur.seller_id.fillna("\x00NULL") == (r.seller_id if r.seller_id is not None else "\x00NULL")].order_value
        n = len(vals)
        assert r.orders == n
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (vals < v).sum() <= (qq + 0.01) * n and (vals <= v).sum() >= (qq - 0.01) * n
    sample = sketches.stratified_order_sample(spark, base).toPandas()
    n = len(cur)
    assert abs(len(sample) - 0.01 * n) <= 3 * (0.0099 * n) ** 0.5 + 1
    assert set(sample.order_id) <= set(cur.order_id)
    other = sketches.stratified_order_sample(spark, base, seed=5).toPandas()
    assert set(other.order_id) != set(sample.order_id)


def test_sessions_cross_time_buckets_for_a_hot_key(spark):
    import random

    from orderlake.operators.sessions import sessionize

    # Made-up events: one hot key with most of the events, spread over many
    # hours, with gaps just under, exactly at and just over the limit.
    rnd = random.Random(3)
    t = dt.datetime(2026, 5, 4)
    events = []
    for i in range(400):
        t += dt.timedelta(seconds=rnd.choice([5, 60, 599, 600, 601, 3600 * 3]))
        events.append(("hot" if i % 5 else f"k{i % 7}", f"e{i}", t))
    df = spark.createDataFrame(events, "k string, id string, ts timestamp")
    got = sessionize(df, "k", "ts", 600, bucket_seconds=900, tie="id").select("k", "id", "session").collect()
    got = {(r.k, r.id): r.session for r in got}
    expected = {}
    by_key = {}
    for k, i, ts in sorted(events, key=lambda e: (e[0], e[2], e[1])):
        prev = by_key.get(k)
        if prev is None or (ts - prev[0]).total_seconds() > 600:
            n = (prev[1] + 1) if prev else 1
        else:
            n = prev[1]
        by_key[k] = (ts, n)
        expected[(k, i)] = n
    assert got == expected


def test_replaying_notifications_changes_nothing(spark, tmp_path):
    from conftest import data_dir
    from orderlake.plans import audit_reports
    from orderlake.sources.tables import read_table, stream_table

    base = data_dir("sf0.01")
    work = str(tmp_path)
    current = read_table(spark, base, "file_audit")
    audit_reports.record_notified_objects(stream_table(spark, base, "bucket_notifications"), f"{work}/c",
                                          f"{work}/ck1")
    once = sorted(audit_reports.audit_table(spark, current, f"{work}/c").collect())
    # The same messages again, through a second consumer writing to the same log.
    audit_reports.record_notified_objects(stream_table(spark, base, "bucket_notifications"), f"{work}/c2",
                                          f"{work}/ck2")
    import shutil
    for batch in os.listdir(f"{work}/c2"):
        shutil.copytree(f"{work}/c2/{batch}", f"{work}/c/batch_id={100 + int(batch.split('=')[1])}")
    twice = sorted(audit_reports.audit_table(spark, current, f"{work}/c").collect())
    assert once == twice
