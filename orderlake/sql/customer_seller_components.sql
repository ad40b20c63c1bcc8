-- include: _order_ctes
, nodes AS (
  SELECT DISTINCT customer_id AS id, 'customer' AS kind, customer_id || chr(0) || 'c' AS k FROM cur WHERE customer_id IS NOT NULL
  UNION
  SELECT DISTINCT seller_id, 'seller', seller_id || chr(0) || 's' FROM cur WHERE seller_id IS NOT NULL
), links AS (
  SELECT DISTINCT customer_id || chr(0) || 'c' AS a, seller_id || chr(0) || 's' AS b
  FROM cur WHERE customer_id IS NOT NULL AND seller_id IS NOT NULL
), edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
reach(node, label) AS (
  SELECT k, k FROM nodes
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON r.node = e.src
), comp AS (SELECT node, min(label) AS label FROM reach GROUP BY node)
SELECT n.id AS node, n.kind, split_part(c.label, chr(0), 1) AS component,
       count(*) OVER (PARTITION BY c.label) AS component_size
FROM nodes n JOIN comp c ON c.node = n.k
