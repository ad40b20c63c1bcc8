SELECT record_id, min(shard_id) AS shard_id, min(seq) AS seq, count(*) AS copies
FROM order_stream GROUP BY record_id HAVING count(*) >= 2
