-- uses: upload_records
WITH files AS (
    SELECT upload_id, device_id, export_date, received_at, count(*) AS n,
           coalesce(sum(TOTAL_TTC), 0) AS gross, list((content, nth_copy)) AS records
    FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, content) AS nth_copy
          FROM (SELECT *, json_array(ART_ID, VTE_DATE_HEURE, VTE_HEURE, ART_LIBELLE,
                    VTE_QUANTITE::TEXT, VTE_PRIX_DE_VENTE::TEXT, TOTAL_TTC::TEXT, TOTAL_HT::TEXT,
                    TOTAL_TVA::TEXT, VTE_ORDRE, USR_NOM)::TEXT AS content FROM upload_records))
    GROUP BY ALL
), resends AS (
    SELECT *, lag(files) OVER (PARTITION BY device_id, export_date ORDER BY received_at, upload_id)
              AS earlier
    FROM files
), compared AS (
    SELECT *, len(list_intersect(records, earlier.records)) AS n_kept
    FROM resends WHERE earlier.upload_id IS NOT NULL
)
SELECT upload_id, device_id, export_date, earlier.upload_id AS previous_upload_id,
       n - n_kept AS n_added, earlier.n - n_kept AS n_removed, n_kept,
       gross - earlier.gross AS gross_change
FROM compared
