-- uses: valid_lines
SELECT device_id, sale_date AS export_date,
       row_number() OVER (
           PARTITION BY device_id, sale_date
           ORDER BY date_creation, ticket_id, idx_element NULLS FIRST, article_id NULLS FIRST,
                    mtt_total, quantite NULLS FIRST, libelle NULLS FIRST) AS row_no,
       date_creation AS sold_at, ticket_id, idx_element, article_id, mtt_total, quantite, libelle
FROM valid_lines
