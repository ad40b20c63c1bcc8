SELECT CASE WHEN starts_with(object_key, 'orders/') THEN 'orders'
            WHEN starts_with(object_key, 'order-errors/') THEN 'order-errors' ELSE 'other' END AS key_family,
       count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects, count(*) FILTER (WHERE size_bytes < 1000) AS under_1kb,
       max(size_bytes) AS max_bytes, CAST(sum(size_bytes) AS DOUBLE) / count(*) AS avg_bytes
FROM landing_objects GROUP BY 1
