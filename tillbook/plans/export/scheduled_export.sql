-- uses: business_date, dry_run_outcomes
SELECT device_id, fire_at, export_date, n_rows, http_status, outcome
FROM business_date JOIN dry_run_outcomes USING (device_id, export_date)
