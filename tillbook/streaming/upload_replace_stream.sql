-- uses: upload_records
SELECT device_id, export_date, upload_id, received_at,
       count(*) OVER (PARTITION BY device_id, export_date) AS n_versions, count(*) AS n_rows,
       coalesce(sum(TOTAL_TTC), 0) AS gross
FROM upload_records GROUP BY device_id, export_date, upload_id, received_at
QUALIFY row_number() OVER (PARTITION BY device_id, export_date
                           ORDER BY received_at DESC, upload_id DESC) = 1
