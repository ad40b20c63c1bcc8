-- include: _order_ctes
SELECT date_trunc('hour', arrival_ts) AS arrival_hour, error AS reason, count(*) AS records
FROM decoded WHERE error IS NOT NULL GROUP BY 1, 2
