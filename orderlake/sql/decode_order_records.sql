-- include: _order_ctes
SELECT record_id, seq, status, error, order_id, customer_id, seller_id, order_purchase_timestamp, n_products
FROM decoded
