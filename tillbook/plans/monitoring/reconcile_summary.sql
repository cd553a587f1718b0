-- uses: classed_runs
WITH counted AS (
    SELECT *, ts::DATE AS run_date FROM classed_runs WHERE kind = 'reconcile'
    QUALIFY place = max(place) OVER (PARTITION BY device_id, ts::DATE, export_date)
)
SELECT device_id, run_date, count(*) FILTER (is_ok) AS days_ok,
       count(*) FILTER (NOT is_ok) AS days_failed, days_failed = 0 AS succeeded,
       concat('reconcile: ok=', days_ok, ' failed=', days_failed, chr(10),
              string_agg(result, chr(10) ORDER BY export_date DESC)) AS report
FROM counted GROUP BY device_id, run_date
