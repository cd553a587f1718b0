-- uses: status_records, till_settings
SELECT device_id, lag(ts) OVER till AS silent_from, ts AS back_at,
       (epoch_us(ts) - epoch_us(lag(ts) OVER till)) // 1000000 AS silent_seconds,
       CASE WHEN lag(state) OVER till = 'stopped' THEN 'stopped'
            WHEN last_run = 'never' AND lag(last_run) OVER till IS DISTINCT FROM 'never'
            THEN 'restarted' ELSE 'unknown' END AS cause
FROM status_records LEFT JOIN till_settings USING (device_id)
WINDOW till AS (PARTITION BY device_id ORDER BY ts, message_id)
QUALIFY silent_from + to_seconds(coalesce(heartbeat_seconds, 300)::BIGINT * 3) < ts
