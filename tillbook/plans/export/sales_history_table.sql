-- uses: export_rows
SELECT * EXCLUDE (own) FROM export_rows WHERE own
