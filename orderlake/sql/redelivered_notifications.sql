SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       max(receive_count) AS max_receive_count,
       CAST(max(CASE WHEN json_valid(body) AND json_type(body, '$.Records') = 'ARRAY'
                     THEN json_array_length(body, '$.Records') ELSE 0 END) AS INTEGER) AS items
FROM bucket_notifications GROUP BY message_id HAVING count(*) >= 2
