-- uses: valid_lines
SELECT device_id, ticket_id, date_creation, article_id, quantite, mtt_total, unit_price,
       quantile_disc(unit_price, 0.5) OVER article AS usual_price
FROM valid_lines WHERE mtt_total > 0 AND quantite > 0 AND article_id IS NOT NULL
WINDOW article AS (PARTITION BY device_id, article_id)
QUALIFY count(*) OVER article >= 10 AND usual_price > 0
    AND (unit_price >= 5 * usual_price OR 5 * unit_price <= usual_price)
