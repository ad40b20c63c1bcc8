-- include: _order_ctes
SELECT CASE grouping(purchase_date, seller_id) WHEN 0 THEN 'date_seller' WHEN 1 THEN 'date' WHEN 2 THEN 'seller' ELSE 'all' END AS level,
       purchase_date, seller_id, count(*) AS lines, CAST(sum(line_revenue) AS BIGINT) AS revenue
FROM (SELECT CAST(purchase_ts AS DATE) AS purchase_date, seller_id, line_revenue FROM lines WHERE purchase_ts IS NOT NULL)
GROUP BY CUBE (purchase_date, seller_id)
