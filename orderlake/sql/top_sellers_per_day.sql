-- include: _order_ctes
SELECT * FROM (
  SELECT purchase_date, seller_id, revenue, CAST(rank() OVER (PARTITION BY purchase_date ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(purchase_ts AS DATE) AS purchase_date, seller_id, CAST(sum(line_revenue) AS BIGINT) AS revenue
        FROM lines WHERE purchase_ts IS NOT NULL AND seller_id IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
