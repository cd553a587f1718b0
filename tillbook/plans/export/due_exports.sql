-- uses: business_date, dry_run_outcomes
WITH starts AS (
    SELECT *, unnest(['2024-02-01 12:00:00', '2024-02-01 23:30:00'])::TIMESTAMP AS started_at
    FROM business_date
), last_due AS (
    SELECT device_id, min(started_at) AS started_at,
           fire_at - to_days((fire_at > started_at)::INT) AS fire_at,
           export_date - (fire_at > started_at)::INT AS export_date
    FROM starts GROUP BY ALL
)
SELECT * FROM last_due JOIN dry_run_outcomes USING (device_id, export_date)
