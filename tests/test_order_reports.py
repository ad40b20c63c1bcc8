"""Order-stream reports against plain-Python versions of the same rules."""

import pytest

import bruteforce
from conftest import data_dir
from frames import assert_same
from orderlake.plans import basket_mining, communities, order_reports, stream_records

EXACT = {
    "decode_order_records": stream_records.decode_order_records,
    "order_record_errors": stream_records.order_record_errors,
    "current_orders": stream_records.current_orders,
    "order_version_history": stream_records.order_version_history,
    "arrival_lag_by_day": stream_records.arrival_lag_by_day,
    "partition_key_skew": stream_records.partition_key_skew,
    "replayed_records": stream_records.replayed_records,
    "hourly_revenue": order_reports.hourly_revenue,
    "daily_seller_revenue": order_reports.daily_seller_revenue,
    "top_sellers_per_day": order_reports.top_sellers_per_day,
    "top_products_per_day": order_reports.top_products_per_day,
    "customer_order_summary": order_reports.customer_order_summary,
    "new_vs_returning_customers": order_reports.new_vs_returning_customers,
    "basket_size_histogram": order_reports.basket_size_histogram,
    "product_price_changes": order_reports.product_price_changes,
    "product_name_variants": order_reports.product_name_variants,
    "revenue_rollup": order_reports.revenue_rollup,
    "customer_sessions": order_reports.customer_sessions,
    "order_value_outliers": order_reports.order_value_outliers,
    "seller_status_revenue": order_reports.seller_status_revenue,
    "product_pair_counts": basket_mining.product_pair_counts,
    "frequent_product_itemsets": basket_mining.frequent_product_itemsets,
    "product_association_rules": basket_mining.product_association_rules,
    "customer_seller_components": communities.customer_seller_components,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_report_matches_bruteforce(spark, name, scale):
    base = data_dir(scale)
    actual = EXACT[name](spark, base).toPandas()
    expected = bruteforce.report(name, base)
    assert_same(actual, expected, list(actual.columns), rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoded_results_decode_to_valued_orders(spark, scale):
    import base64
    import json

    base = data_dir(scale)
    got = {r.record_id: r for r in stream_records.encode_transform_results(spark, base).collect()}
    d = bruteforce.decoded_records(base)
    assert len(got) == len(d)
    for r in d.itertuples(index=False):
        out = got[r.record_id]
        if r.error is not None:
            assert out.result == "ProcessingFailed" and out.data == r.data
            continue
        assert out.result == "Ok"
        o = json.loads(base64.b64decode(out.data).decode("utf-8"))
        src = json.loads(base64.b64decode(r.data).decode("utf-8"))
        assert o["order_value"] == r.order_value
        assert [o[k] for k in ("order_id", "customer_id", "seller_id", "order_purchase_timestamp")] == \
            [src[k] for k in ("order_id", "customer_id", "seller_id", "order_purchase_timestamp")]
        assert [(p["product_code"], p["product_name"], p["product_price"], p["product_qty"]) for p in o["products"]] == \
            [(p.get("product_code"), p.get("product_name"), p["product_price"], p["product_qty"]) for p in src["products"]]
