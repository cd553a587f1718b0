-- uses: valid_lines
WITH refunds AS (
    SELECT device_id, ticket_id, article_id, mtt_total AS amount, count(*) AS n_lines,
           date_creation AS refunded_at
    FROM valid_lines WHERE mtt_total < 0 AND article_id IS NOT NULL GROUP BY ALL
)
SELECT r.*, s.ticket_id AS sale_ticket_id, s.date_creation AS sold_at
FROM refunds r
LEFT JOIN valid_lines s
  ON s.device_id = r.device_id AND s.article_id = r.article_id AND s.mtt_total = -amount
 AND s.date_creation < refunded_at AND s.date_creation >= refunded_at - INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY r.device_id, r.ticket_id, r.article_id, amount
                           ORDER BY s.date_creation DESC, s.ticket_id DESC) = 1
