-- include: _order_ctes
, timed AS (
  SELECT customer_id, order_id, purchase_ts, order_value,
         CASE WHEN lag(purchase_ts) OVER w IS NULL
                   OR epoch_us(purchase_ts) - epoch_us(lag(purchase_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM cur WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_ts, order_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY purchase_ts, order_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM timed
)
SELECT customer_id, min(purchase_ts) AS session_start, max(purchase_ts) AS session_end, count(*) AS orders,
       CAST(sum(order_value) AS BIGINT) AS revenue
FROM numbered GROUP BY customer_id, session
