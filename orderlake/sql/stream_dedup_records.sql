SELECT DISTINCT ON (record_id) record_id, seq, shard_id, partition_key, arrival_ts, data FROM order_stream
