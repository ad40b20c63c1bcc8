-- include: _order_ctes
, checked AS (
  SELECT *, coalesce(list_bool_and(list_transform(items, lambda x: list_contains(json_keys(x), 'product_code')
                                                                   AND list_contains(json_keys(x), 'product_name'))), true) AS named
  FROM valid
), lake AS (
  SELECT * FROM checked QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC, record_id DESC) = 1
), served AS (
  SELECT * FROM checked WHERE named QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC, record_id DESC) = 1
)
SELECT l.order_id, l.record_id AS lake_record_id, l.seq AS lake_seq, l.order_value AS lake_value,
       s.record_id AS served_record_id, s.seq AS served_seq, s.order_value AS served_value
FROM lake l LEFT JOIN served s ON l.order_id = s.order_id
WHERE l.record_id IS DISTINCT FROM s.record_id
