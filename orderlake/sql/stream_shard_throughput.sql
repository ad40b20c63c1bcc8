SELECT shard_id, date_trunc('minute', arrival_ts) AS minute, count(*) AS rows, count(DISTINCT record_id) AS records,
       CAST(sum(length(data)) AS BIGINT) AS chars
FROM order_stream GROUP BY 1, 2
