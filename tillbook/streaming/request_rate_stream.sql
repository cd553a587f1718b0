-- uses: decoded_commands
SELECT date_trunc('hour', ts) AS hour_start, action, count(DISTINCT request_id) AS n_requests,
       count(*) - n_requests AS n_redelivered, count(DISTINCT device_id) AS n_tills,
       n_requests * CASE action WHEN 'sync' THEN 1 WHEN 'reconcile' THEN 30 ELSE 0 END AS days_asked
FROM decoded_commands GROUP BY hour_start, action
