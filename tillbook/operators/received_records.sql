-- The typed records, header included, of the good files among both kinds of received files.
WITH received AS (
    SELECT {'is_upload': is_upload, 'number': upload_id} AS upload_id, * EXCLUDE (upload_id)
    FROM (SELECT *, true AS is_upload FROM pos_uploads
          UNION ALL SELECT *, false FROM pos_received_files)
), tokenised AS (
    SELECT upload_id, csv_text,
           regexp_extract_all(csv_text, '("(?:[^"]|"")*"|[^",\r\n]*)(,|\r\n)') AS tokens
    FROM received
), tokens AS (
    SELECT upload_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenised WHERE array_to_string(tokens, '') = csv_text AND ends_with(csv_text, chr(10))
), fields AS (
    SELECT upload_id, place, regexp_replace(token, '(,|\r\n)$', '') AS raw,
           nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') AS field,
           count(*) FILTER (NOT ends_with(token, ',')) OVER (
               PARTITION BY upload_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens
), records AS (
    SELECT upload_id, record_no, list(field ORDER BY place) AS f FROM fields GROUP BY ALL
), typed AS (
    SELECT upload_id, record_no, TRY_CAST(f[1] AS BIGINT) AS ART_ID,
           TRY_CAST(f[2] AS TIMESTAMP) AS VTE_DATE_HEURE, f[3] AS VTE_HEURE, f[4] AS ART_LIBELLE,
           TRY_CAST(f[5] AS DECIMAL(12,3)) AS VTE_QUANTITE,
           TRY_CAST(f[6] AS DECIMAL(20,2)) AS VTE_PRIX_DE_VENTE,
           TRY_CAST(f[7] AS DECIMAL(20,2)) AS TOTAL_TTC, TRY_CAST(f[8] AS DECIMAL(20,2)) AS TOTAL_HT,
           TRY_CAST(f[9] AS DECIMAL(20,2)) AS TOTAL_TVA, TRY_CAST(f[10] AS BIGINT) AS VTE_ORDRE,
           f[11] AS USR_NOM,
           CASE WHEN record_no = 0
           THEN f = ['ART_ID', 'VTE_DATE_HEURE', 'VTE_HEURE', 'ART_LIBELLE', 'VTE_QUANTITE',
                     'VTE_PRIX_DE_VENTE', 'TOTAL_TTC', 'TOTAL_HT', 'TOTAL_TVA', 'VTE_ORDRE', 'USR_NOM']
           ELSE len(f) = 11 AND year(VTE_DATE_HEURE) > 0
                AND f[2] IN (strftime(VTE_DATE_HEURE, '%Y-%m-%d %H:%M:%S'),
                             strftime(VTE_DATE_HEURE, '%Y-%m-%d %H:%M:%S.%f'))
                AND (f[1] IS NULL OR f[1] ~ '^-?[0-9]+$' AND ART_ID IS NOT NULL)
                AND (f[10] IS NULL OR f[10] ~ '^-?[0-9]+$' AND VTE_ORDRE IS NOT NULL)
                AND (f[5] IS NULL OR f[5] ~ '^-?[0-9]*(\.[0-9]{0,3}0*)?$' AND VTE_QUANTITE IS NOT NULL)
                AND list_bool_and(list_transform(f[6:9], lambda x: x IS NULL OR
                    x ~ '^-?[0-9]*(\.[0-9]{0,2}0*)?$' AND TRY_CAST(x AS DECIMAL(20,2)) IS NOT NULL))
           END AS fits
    FROM records
), good AS (
    SELECT upload_id, min(VTE_DATE_HEURE::DATE) AS export_date FROM typed GROUP BY ALL
    HAVING bool_and(coalesce(fits, false)) AND count(DISTINCT VTE_DATE_HEURE::DATE) <= 1
)
SELECT upload_id.number AS upload_id, record_no, device_id,
       typed.* EXCLUDE (upload_id, record_no, fits), export_date, received_at, is_upload
FROM typed JOIN good USING (upload_id) JOIN received USING (upload_id)
