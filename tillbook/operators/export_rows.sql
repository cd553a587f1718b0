-- Every day's export rows twice: by each till's own settings, and at 10% by creation.
-- uses: uncancelled_lines, till_settings, vat_splits
WITH dated AS (
    SELECT false AS own, *, 10::DECIMAL(7,4) AS vat_rate, date_creation AS sold_at
    FROM uncancelled_lines
    UNION ALL
    SELECT true, l.*, vat_rate,
           CASE date_column WHEN 'date_creation' THEN date_creation
                            WHEN 'date_update' THEN date_update END
    FROM uncancelled_lines l JOIN till_settings USING (device_id)
)
SELECT own, device_id, sold_at::DATE AS export_date,
       row_number() OVER (
           PARTITION BY own, device_id, sold_at::DATE
           ORDER BY sold_at, ticket_id, idx_element NULLS FIRST, article_id NULLS FIRST, mtt_total,
                    quantite NULLS FIRST, libelle NULLS FIRST) AS row_no,
       vat_rate, article_id AS ART_ID, sold_at AS VTE_DATE_HEURE,
       replace(strftime(sold_at, '%-H:%M:%S.%f'), '.000000', '') AS VTE_HEURE,
       libelle AS ART_LIBELLE, quantite AS VTE_QUANTITE, unit_price AS VTE_PRIX_DE_VENTE,
       s.gross AS TOTAL_TTC, net AS TOTAL_HT, vat AS TOTAL_TVA, ticket_id AS VTE_ORDRE,
       login AS USR_NOM
FROM dated JOIN vat_splits s USING (mtt_total, vat_rate)
WHERE sold_at IS NOT NULL
