-- uses: cashier_tickets
WITH months AS (
    SELECT device_id, user_id, date_trunc('month', date_creation)::DATE AS sale_month,
           count(*) AS n_tickets, count(*) FILTER (cancelled) AS n_cancelled, sum(gross) AS gross,
           sum(refunds) AS refunds
    FROM cashier_tickets GROUP BY ALL
)
SELECT m.device_id, user_id, sale_month, login, n_tickets, n_cancelled,
       n_cancelled / n_tickets AS cancel_rate,
       sum(n_cancelled) OVER peers / sum(n_tickets) OVER peers AS peer_cancel_rate, gross, refunds
FROM months m LEFT JOIN pos_users u ON u.device_id = m.device_id AND u.id = m.user_id
WINDOW peers AS (PARTITION BY m.device_id, sale_month ORDER BY user_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
