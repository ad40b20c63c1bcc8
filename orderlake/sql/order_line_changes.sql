-- include: _order_ctes
, placed AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq, record_id) AS place FROM valid
), totals AS (
  SELECT order_id, place, seller_id, code, sum(qty) AS units, sum(price * qty) AS revenue
  FROM (SELECT order_id, place, seller_id, json_extract_string(x, '$.product_code') AS code,
               CAST(json_extract_string(x, '$.product_price') AS BIGINT) AS price, CAST(json_extract_string(x, '$.product_qty') AS BIGINT) AS qty
        FROM (SELECT *, unnest(items) AS x FROM placed))
  GROUP BY ALL
), compared AS (
  SELECT coalesce(new.order_id, old.order_id) AS order_id, coalesce(new.place, old.place + 1) AS place,
         coalesce(new.seller_id, old.seller_id) AS seller_id, coalesce(new.code, old.code) AS product_code,
         coalesce(new.units, 0) - coalesce(old.units, 0) AS units, coalesce(new.revenue, 0) - coalesce(old.revenue, 0) AS revenue
  FROM totals new FULL JOIN totals old ON new.order_id = old.order_id AND new.place = old.place + 1
       AND new.seller_id IS NOT DISTINCT FROM old.seller_id AND new.code IS NOT DISTINCT FROM old.code
)
SELECT order_id, record_id, seq, c.seller_id, product_code, CAST(units AS BIGINT) AS units_change, CAST(revenue AS BIGINT) AS revenue_change
FROM compared c JOIN placed p USING (order_id, place)
WHERE units <> 0 OR revenue <> 0
