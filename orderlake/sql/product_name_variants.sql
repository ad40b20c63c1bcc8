-- include: _order_ctes
, named AS (
  SELECT product_code, product_name, count(*) AS n FROM lines
  WHERE product_code IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2
)
SELECT product_code, count(*) AS names,
       count(DISTINCT lower(trim(regexp_replace(product_name, '\s+', ' ', 'g')))) AS normal_names,
       arg_min(product_name, (-n, product_name)) AS canonical_name
FROM named GROUP BY product_code HAVING count(*) >= 2
