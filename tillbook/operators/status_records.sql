-- The distinct messages that are status records.
SELECT message_id, device_id, ts, body ->> 'state' AS state, body ->> 'last_run' AS last_run,
       body ->> 'timestamp' AS till_clock
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM pos_status)
WHERE state IN ('waiting', 'running', 'stopped')
