-- include: _order_ctes
SELECT seller_id, count(*) AS orders, CAST(sum(order_value) AS BIGINT) AS revenue,
       CAST(sum(coalesce(list_sum(list_transform(items, lambda x: CAST(json_extract_string(x, '$.product_qty') AS BIGINT))), 0)) AS BIGINT) AS units
FROM cur GROUP BY seller_id
