-- include: _order_ctes
SELECT date_trunc('hour', purchase_ts) AS purchase_hour, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(product_qty) AS BIGINT) AS units, CAST(sum(line_revenue) AS BIGINT) AS revenue
FROM lines GROUP BY 1
