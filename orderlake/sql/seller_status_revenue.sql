-- include: _order_ctes
SELECT coalesce(d.status, 'unknown') AS status, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(sum(l.line_revenue) AS BIGINT) AS revenue
FROM lines l LEFT JOIN seller_directory d ON l.seller_id = d.seller_id
GROUP BY 1
