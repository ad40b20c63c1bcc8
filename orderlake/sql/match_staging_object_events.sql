SELECT event_id, event_time, detail.object.key AS object_key
FROM bus_events
WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND detail.bucket.name = 'orders-staging-area'
