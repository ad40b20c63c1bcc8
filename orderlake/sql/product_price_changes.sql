-- include: _order_ctes
SELECT product_code, count(DISTINCT product_price) AS prices, min(product_price) AS min_price,
       max(product_price) AS max_price, count(*) AS lines
FROM lines WHERE product_code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product_price) >= 2
