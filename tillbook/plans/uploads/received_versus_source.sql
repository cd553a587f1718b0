-- uses: received_records, export_rows, till_settings
WITH files AS (
    SELECT upload_id, device_id, export_date,
           CASE WHEN n_records IS NULL THEN 'damaged' WHEN n_records = 0 THEN 'empty'
                WHEN vat_rate IS NULL OR date_column IS NULL THEN 'no_settings' END AS fault,
           n_records AS n_received
    FROM pos_received_files LEFT JOIN till_settings USING (device_id) LEFT JOIN (
        SELECT upload_id, export_date, max(record_no) AS n_records
        FROM received_records WHERE NOT is_upload GROUP BY ALL
    ) USING (upload_id)
), sides AS (
    SELECT upload_id, true AS received, COLUMNS('^(ART|VTE|TOTAL|USR)_')
    FROM received_records WHERE NOT is_upload AND record_no > 0
    UNION ALL
    SELECT upload_id, false, COLUMNS('^(ART|VTE|TOTAL|USR)_') FROM files JOIN (
        SELECT * REPLACE (nullif(ART_LIBELLE, '') AS ART_LIBELLE, nullif(USR_NOM, '') AS USR_NOM)
        FROM export_rows WHERE own
    ) USING (device_id, export_date)
), counted AS (
    SELECT * EXCLUDE (received), count(*) FILTER (received) AS r, count(*) FILTER (NOT received) AS s
    FROM sides GROUP BY ALL
), compared AS (
    SELECT upload_id, sum(s) AS n_source, sum(least(r, s)) AS n_matched,
           sum(s - least(r, s)) AS n_missing, sum(r - least(r, s)) AS n_extra,
           coalesce(sum(TOTAL_TTC * (r - s)::INT), 0) AS gross_difference
    FROM counted JOIN files USING (upload_id) WHERE fault IS NULL GROUP BY ALL
)
SELECT upload_id, device_id, export_date,
       coalesce(fault, CASE WHEN n_missing + n_extra = 0 THEN 'equal' ELSE 'different' END) AS verdict,
       n_received, compared.* EXCLUDE (upload_id)
FROM files LEFT JOIN compared USING (upload_id)
