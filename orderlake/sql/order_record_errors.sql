-- include: _order_ctes
SELECT record_id, seq, arrival_ts, data, error FROM decoded WHERE error IS NOT NULL
