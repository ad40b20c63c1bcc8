WITH k AS (
  SELECT partition_key, min(shard_id) AS shard_id, count(DISTINCT record_id) AS records
  FROM order_stream GROUP BY partition_key
)
SELECT partition_key, shard_id, records, CAST(records AS DOUBLE) / sum(records) OVER () AS share,
       CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY shard_id) AS shard_share
FROM k
