-- uses: valid_lines
SELECT *, n_tickets / sum(n_tickets) OVER (PARTITION BY device_id) AS ticket_share
FROM (SELECT device_id, isodow(sale_date)::INT AS iso_weekday, hour(date_creation)::INT AS sale_hour,
             count(DISTINCT ticket_id) AS n_tickets, sum(gross) AS gross,
             count(DISTINCT sale_date) AS n_days
      FROM valid_lines GROUP BY ALL)
