-- include: _order_ctes
SELECT n_products, count(*) AS orders, avg(CAST(order_value AS DOUBLE)) AS avg_value FROM cur GROUP BY 1
