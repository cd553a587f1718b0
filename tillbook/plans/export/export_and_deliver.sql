-- uses: dry_run_outcomes
SELECT * FROM dry_run_outcomes WHERE export_date = DATE '2024-01-15'
