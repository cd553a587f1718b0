-- uses: decode_requests, classed_runs
SELECT request_id, q.device_id, q.ts AS requested_at, arg_min(run_id, place) AS run_id,
       arg_min(is_ok, place) AS is_ok, (epoch_us(min(r.ts)) - epoch_us(q.ts)) // 1000000 AS wait_seconds
FROM decode_requests q
LEFT JOIN classed_runs r
  ON r.device_id = q.device_id AND kind = 'sync' AND export_date = q.ts::DATE
 AND r.ts BETWEEN q.ts AND q.ts + INTERVAL 1 HOUR
WHERE cmd = 'sync' GROUP BY request_id, q.device_id, q.ts
