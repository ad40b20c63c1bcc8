-- include: _order_ctes
SELECT * FROM (
  SELECT purchase_date, product_code, units, revenue,
         CAST(rank() OVER (PARTITION BY purchase_date ORDER BY units DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(purchase_ts AS DATE) AS purchase_date, product_code, CAST(sum(product_qty) AS BIGINT) AS units,
               CAST(sum(line_revenue) AS BIGINT) AS revenue
        FROM lines WHERE purchase_ts IS NOT NULL AND product_code IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
