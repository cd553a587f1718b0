WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 20 MINUTE AS starts
    FROM (SELECT DISTINCT message_id, device_id, ts FROM pos_status)
)
SELECT device_id, min(ts) AS online_from, max(ts) AS last_seen, count(*) AS n_messages
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY ts) AS nth FROM marked)
GROUP BY device_id, nth
