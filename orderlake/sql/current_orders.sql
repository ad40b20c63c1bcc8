-- include: _order_ctes
SELECT order_id, seq, record_id, arrival_ts, customer_id, seller_id, order_purchase_timestamp, purchase_ts,
       n_products, order_value, versions
FROM cur
