-- Dated tickets with a cashier, and the takings of their valid lines.
-- uses: valid_lines
SELECT t.device_id, t.user_id, t.id, t.date_creation, coalesce(t.is_annule, 0) <> 0 AS cancelled,
       coalesce(sum(l.gross), 0) AS gross, coalesce(sum(l.gross) FILTER (mtt_total < 0), 0) AS refunds
FROM pos_tickets t LEFT JOIN valid_lines l ON l.device_id = t.device_id AND l.ticket_id = t.id
WHERE t.user_id IS NOT NULL AND t.date_creation IS NOT NULL
GROUP BY ALL
