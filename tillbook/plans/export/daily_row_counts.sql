-- uses: day_gross
SELECT device_id, sale_date AS export_date, coalesce(n_lines, 0) AS n_rows
FROM (SELECT device_id, DATE '2024-01-01' + unnest(range(91))::INT AS sale_date FROM pos_devices)
LEFT JOIN day_gross USING (device_id, sale_date)
