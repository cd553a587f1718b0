-- uses: classed_runs
WITH streaks AS (
    SELECT device_id, arg_min(run_id, place) AS first_run_id, min(ts) AS started_at,
           max(ts) AS last_failed_at, count(*) AS n_runs, count(DISTINCT export_date) AS n_days,
           max(place) + 1 AS place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY device_id ORDER BY place) AS streak
          FROM classed_runs WHERE NOT is_ok)
    GROUP BY device_id, streak HAVING count(*) >= 3
)
SELECT s.* EXCLUDE (place), ts AS recovered_at
FROM streaks s LEFT JOIN classed_runs USING (device_id, place)
