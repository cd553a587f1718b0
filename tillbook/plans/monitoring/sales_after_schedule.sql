-- uses: classed_runs, valid_lines
WITH cutoffs AS (
    SELECT device_id, export_date, max(ts) AS cutoff_ts
    FROM classed_runs WHERE is_ok AND kind = 'scheduled' GROUP BY ALL
), missed AS (
    SELECT c.*, count(DISTINCT ticket_id) AS n_tickets, count(*) AS n_lines, sum(gross) AS gross,
           max(date_creation) AS last_sale_ts
    FROM cutoffs c JOIN valid_lines l
      ON l.device_id = c.device_id AND sale_date = export_date AND date_creation > cutoff_ts
    GROUP BY ALL
)
SELECT *, EXISTS (FROM classed_runs r WHERE r.device_id = m.device_id AND is_ok
                  AND r.export_date = m.export_date AND ts >= last_sale_ts) AS caught_up
FROM missed m
