-- uses: dry_run_outcomes
SELECT *, count(*) FILTER (outcome = 'ok') OVER till AS days_ok,
       count(*) FILTER (outcome <> 'ok') OVER till AS days_failed
FROM dry_run_outcomes WHERE export_date < DATE '2024-02-01'
WINDOW till AS (PARTITION BY device_id)
