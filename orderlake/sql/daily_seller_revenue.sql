-- include: _order_ctes
SELECT CAST(purchase_ts AS DATE) AS purchase_date, seller_id, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(order_value) AS BIGINT) AS revenue
FROM cur WHERE purchase_ts IS NOT NULL GROUP BY 1, 2
