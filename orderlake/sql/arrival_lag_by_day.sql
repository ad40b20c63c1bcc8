-- include: _order_ctes
, firsts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT CAST(purchase_ts AS DATE) AS purchase_date, count(*) AS orders,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(purchase_ts) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(purchase_ts) > 86400000000) AS late_1d,
       CAST(floor(max(epoch_us(arrival_ts) - epoch_us(purchase_ts)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM firsts WHERE purchase_ts IS NOT NULL GROUP BY 1
