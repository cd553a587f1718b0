-- uses: export_rows
SELECT * EXCLUDE (own, export_date, vat_rate)
FROM export_rows WHERE NOT own AND export_date = DATE '2024-01-15'
