-- uses: decode_requests, classed_runs, till_settings
SELECT request_id, q.device_id, q.ts, 'waiting' AS state, typed_schedule AS schedule,
       arg_max(run_id, place) AS run_id, coalesce(arg_max(last_run, place), 'never') AS last_run
FROM decode_requests q
JOIN till_settings USING (device_id)
LEFT JOIN classed_runs r ON r.device_id = q.device_id AND r.ts <= q.ts
WHERE cmd = 'status' GROUP BY request_id, q.device_id, q.ts, typed_schedule
