-- include: _order_ctes
, codes AS (SELECT DISTINCT order_id, product_code FROM lines WHERE product_code IS NOT NULL)
SELECT a.product_code AS code_a, b.product_code AS code_b, count(*) AS orders
FROM codes a JOIN codes b ON a.order_id = b.order_id AND a.product_code < b.product_code
GROUP BY 1, 2 HAVING count(*) >= 2
