-- Shared CTEs: distinct stream records, lake checks, current orders and their lines.
WITH RECURSIVE dedup AS (
  SELECT DISTINCT ON (record_id) record_id, seq, shard_id, partition_key, arrival_ts, data
  FROM order_stream
), txt AS (
  SELECT *,
         regexp_full_match(data, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS b64_ok
  FROM dedup
), txt2 AS (
  SELECT *, CASE WHEN b64_ok THEN try(decode(from_base64(data))) END AS t FROM txt
), obj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS o FROM txt2
), chk AS (
  SELECT *,
    CASE WHEN NOT b64_ok THEN 'bad_base64'
         WHEN t IS NULL THEN 'bad_utf8'
         WHEN o IS NULL THEN 'bad_json'
         WHEN NOT (list_contains(json_keys(o), 'order_id') AND list_contains(json_keys(o), 'customer_id')
                   AND list_contains(json_keys(o), 'seller_id')
                   AND list_contains(json_keys(o), 'order_purchase_timestamp')
                   AND list_contains(json_keys(o), 'products')) THEN 'missing_key'
         WHEN json_type(o, '$.order_id') = 'NULL' THEN 'null_order_id'
         WHEN coalesce(json_type(o, '$.products'), '') <> 'ARRAY'
              OR NOT coalesce(list_bool_and(list_transform(json_extract(o, '$.products[*]'), lambda x:
                   coalesce(json_type(x) = 'OBJECT'
                            AND json_type(x, '$.product_price') IN ('BIGINT', 'UBIGINT')
                            AND json_type(x, '$.product_qty') IN ('BIGINT', 'UBIGINT')
                            AND try_cast(json_extract_string(x, '$.product_price') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                            AND try_cast(json_extract_string(x, '$.product_qty') AS HUGEINT) BETWEEN -2147483648 AND 2147483647,
                            false))), true) THEN 'bad_products'
    END AS error
  FROM obj
), decoded AS (
  SELECT record_id, seq, shard_id, partition_key, arrival_ts, data, error,
         CASE WHEN error IS NULL THEN 'ok' ELSE 'error' END AS status,
         CASE WHEN json_type(o, '$.order_id') = 'VARCHAR' THEN json_extract_string(o, '$.order_id') END AS order_id,
         CASE WHEN json_type(o, '$.customer_id') = 'VARCHAR' THEN json_extract_string(o, '$.customer_id') END AS customer_id,
         CASE WHEN json_type(o, '$.seller_id') = 'VARCHAR' THEN json_extract_string(o, '$.seller_id') END AS seller_id,
         CASE WHEN json_type(o, '$.order_purchase_timestamp') = 'VARCHAR'
              THEN json_extract_string(o, '$.order_purchase_timestamp') END AS order_purchase_timestamp,
         CASE WHEN json_type(o, '$.products') = 'ARRAY' THEN CAST(json_array_length(o, '$.products') AS INTEGER) END AS n_products,
         CASE WHEN error IS NULL THEN json_extract(o, '$.products[*]') END AS items
  FROM chk
), valid AS (
  SELECT *,
         CAST(coalesce(list_sum(list_transform(items, lambda x: CAST(json_extract_string(x, '$.product_price') AS BIGINT)
                                                         * CAST(json_extract_string(x, '$.product_qty') AS BIGINT))), 0) AS BIGINT) AS order_value,
         CASE WHEN regexp_full_match(order_purchase_timestamp,
                   '\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?)')
              THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(order_purchase_timestamp, '(?:Z|[+-]\d{2}:\d{2})$')
                                                 THEN order_purchase_timestamp
                                                 ELSE order_purchase_timestamp || '+00:00' END AS TIMESTAMPTZ)) END AS purchase_ts
  FROM decoded WHERE error IS NULL
), cur AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
), lines AS (
  SELECT order_id, customer_id, seller_id, purchase_ts,
         json_extract_string(x, '$.product_code') AS product_code,
         json_extract_string(x, '$.product_name') AS product_name,
         CAST(json_extract_string(x, '$.product_price') AS INTEGER) AS product_price,
         CAST(json_extract_string(x, '$.product_qty') AS INTEGER) AS product_qty,
         CAST(json_extract_string(x, '$.product_price') AS BIGINT) * CAST(json_extract_string(x, '$.product_qty') AS BIGINT) AS line_revenue
  FROM (SELECT *, unnest(items) AS x FROM cur)
)
