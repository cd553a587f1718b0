-- The records of the files of 2024-01-15, by the tills' own and by uniform settings.
-- uses: export_rows, till_settings
SELECT own, device_id, export_date, row_no AS record_no,
       array_to_string(list_transform(
           [ART_ID::TEXT, replace(strftime(VTE_DATE_HEURE, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
            VTE_HEURE, ART_LIBELLE, VTE_QUANTITE::TEXT, VTE_PRIX_DE_VENTE::TEXT, TOTAL_TTC::TEXT,
            TOTAL_HT::TEXT, TOTAL_TVA::TEXT, VTE_ORDRE::TEXT, USR_NOM],
           lambda x: CASE WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"'
                          ELSE coalesce(x, '') END), ',') AS record_text
FROM export_rows
WHERE export_date = DATE '2024-01-15' AND device_id IN (SELECT device_id FROM pos_devices)
UNION ALL
SELECT unnest(list_distinct([false, vat_rate IS NOT NULL AND date_column IS NOT NULL])), device_id,
       DATE '2024-01-15', 0,
       'ART_ID,VTE_DATE_HEURE,VTE_HEURE,ART_LIBELLE,VTE_QUANTITE,VTE_PRIX_DE_VENTE,TOTAL_TTC,TOTAL_HT,TOTAL_TVA,VTE_ORDRE,USR_NOM'
FROM till_settings
