-- include: _order_ctes
, starts AS (
  SELECT seller_id, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', arrival_ts)) - INTERVAL 15 MINUTE * k AS window_start
  FROM valid, range(0, 4) AS t(k)
)
SELECT window_start, seller_id, count(*) AS records FROM starts GROUP BY 1, 2
