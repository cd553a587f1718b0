-- uses: classed_runs
SELECT d.device_id, coalesce(arg_max(last_run, place), 'never') AS last_run, max(ts) AS last_run_ts,
       max(ts) FILTER (is_ok) AS last_ok_ts, max(export_date) FILTER (is_ok) AS newest_delivered_day,
       count(place) - coalesce(max(place) FILTER (is_ok), 0) AS failures_since_ok
FROM pos_devices d
LEFT JOIN classed_runs r ON r.device_id = d.device_id AND ts < TIMESTAMP '2024-03-01'
GROUP BY d.device_id
