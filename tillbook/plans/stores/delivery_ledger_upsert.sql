-- uses: classed_runs
SELECT device_id, export_date, count(*) AS attempts, count(*) FILTER (is_ok) AS ok_attempts,
       min(ts) FILTER (is_ok) AS first_ok_ts, arg_max(n_rows, place) FILTER (is_ok) AS delivered_rows,
       arg_max(run_id, place) AS last_run_id, arg_max(is_ok, place) AS last_is_ok
FROM classed_runs GROUP BY ALL
