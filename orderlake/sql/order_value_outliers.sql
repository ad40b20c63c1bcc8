-- include: _order_ctes
, stats AS (
  SELECT seller_id, avg(CAST(order_value AS DOUBLE)) AS seller_mean, stddev_pop(CAST(order_value AS DOUBLE)) AS seller_stddev
  FROM cur WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) >= 20
)
SELECT c.order_id, c.seller_id, c.order_value, s.seller_mean, s.seller_stddev,
       (c.order_value - s.seller_mean) / s.seller_stddev AS z
FROM cur c JOIN stats s ON c.seller_id = s.seller_id
WHERE s.seller_stddev > 0 AND abs(c.order_value - s.seller_mean) > 3 * s.seller_stddev
