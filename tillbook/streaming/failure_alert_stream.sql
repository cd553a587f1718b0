-- uses: classed_runs
SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS n_runs,
       count(*) FILTER (NOT is_ok) AS n_failed, count(DISTINCT device_id) AS n_tills,
       count(DISTINCT device_id) FILTER (NOT is_ok) AS n_tills_failing
FROM (SELECT *, date_trunc('hour', ts) - to_hours(unnest([0, 1, 2])) AS window_start
      FROM classed_runs WHERE n_rows IS NOT NULL)
GROUP BY window_start HAVING n_tills_failing >= 3 AND 2 * n_tills_failing > n_tills
