-- uses: valid_lines
SELECT device_id, sale_date, count(DISTINCT ticket_id) AS n_tickets, count(*) AS n_lines,
       sum(l.gross) AS gross, sum(net) AS net, sum(vat) AS vat,
       coalesce(sum(l.gross) FILTER (mtt_total < 0), 0) AS refunds,
       min(date_creation) AS first_sale_ts, max(date_creation) AS last_sale_ts,
       sum(sum(l.gross)) OVER (PARTITION BY device_id ORDER BY sale_date) AS grand_total
FROM valid_lines l GROUP BY device_id, sale_date
