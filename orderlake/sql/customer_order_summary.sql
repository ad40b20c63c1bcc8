-- include: _order_ctes
SELECT customer_id, count(*) AS orders, CAST(sum(order_value) AS BIGINT) AS spend, min(purchase_ts) AS first_purchase,
       max(purchase_ts) AS last_purchase, count(DISTINCT seller_id) AS sellers
FROM cur WHERE customer_id IS NOT NULL GROUP BY 1
