-- uses: cashier_tickets
WITH marked AS (
    SELECT *, date_creation > lag(date_creation) OVER (
                  PARTITION BY device_id, user_id ORDER BY date_creation) + INTERVAL 4 HOUR AS starts
    FROM cashier_tickets
)
SELECT device_id, user_id, min(date_creation) AS shift_start, max(date_creation) AS shift_end,
       count(*) AS n_tickets, sum(gross) AS gross
FROM (SELECT *, count(*) FILTER (starts) OVER (
                    PARTITION BY device_id, user_id ORDER BY date_creation) AS shift FROM marked)
GROUP BY device_id, user_id, shift
