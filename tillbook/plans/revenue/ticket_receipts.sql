-- uses: valid_lines
SELECT device_id, ticket_id, date_creation, login AS cashier, count(*) AS n_lines,
       sum(gross) AS gross, sum(net) AS net, sum(vat) AS vat,
       list(coalesce(libelle, '') ORDER BY idx_element NULLS FIRST, article_id NULLS FIRST,
            mtt_total, quantite NULLS FIRST, libelle NULLS FIRST) AS labels
FROM valid_lines GROUP BY ALL
