-- uses: status_records, till_settings
WITH latest AS (
    SELECT *, TRY_CAST(till_clock AS TIMESTAMP) AS till_ts
    FROM status_records WHERE ts < TIMESTAMP '2024-04-03'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, message_id DESC) = 1
)
SELECT device_id,
       CASE WHEN ts IS NULL THEN 'unseen' WHEN state = 'stopped' THEN 'stopped'
            WHEN ts + to_seconds(heartbeat_seconds::BIGINT * 3) < TIMESTAMP '2024-04-03' THEN 'silent'
            ELSE 'online' END AS presence,
       state, ts AS last_seen,
       CASE WHEN strftime(till_ts, '%Y-%m-%d %H:%M:%S') = till_clock
            THEN date_diff('second', date_trunc('second', ts), till_ts) END AS clock_offset_seconds
FROM till_settings LEFT JOIN latest USING (device_id)
