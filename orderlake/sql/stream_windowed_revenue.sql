-- include: _order_ctes
SELECT time_bucket(INTERVAL 10 MINUTE, purchase_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, purchase_ts) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS orders, CAST(sum(order_value) AS BIGINT) AS revenue
FROM cur WHERE purchase_ts IS NOT NULL AND n_products > 0 GROUP BY 1, 2
