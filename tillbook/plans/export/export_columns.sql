-- uses: export_rows
SELECT * EXCLUDE (own, export_date, row_no, vat_rate) FROM export_rows WHERE NOT own
