-- uses: valid_lines
WITH syncs AS (
    SELECT device_id, unnest(['2024-01-15 13:00:00', '2024-01-15 20:00:00'])::TIMESTAMP AS synced_at
    FROM pos_devices
)
SELECT s.device_id, synced_at, synced_at::DATE AS export_date, count(gross) AS n_rows,
       coalesce(sum(gross), 0) AS gross, 200 AS http_status
FROM syncs s
LEFT JOIN valid_lines l
  ON l.device_id = s.device_id AND sale_date = synced_at::DATE AND date_creation <= synced_at
GROUP BY s.device_id, synced_at
