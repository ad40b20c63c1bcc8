-- include: _order_ctes
SELECT order_id, count(*) AS versions, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(order_value, seq) AS first_value, arg_max(order_value, seq) AS last_value,
       arg_min(n_products, seq) AS first_products, arg_max(n_products, seq) AS last_products,
       CAST(floor((epoch_us(arg_max(arrival_ts, seq)) - epoch_us(arg_min(arrival_ts, seq))) / 1000000.0) AS BIGINT) AS delay_seconds
FROM valid GROUP BY order_id HAVING count(*) >= 2
