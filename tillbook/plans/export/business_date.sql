-- uses: till_settings
SELECT device_id, schedule, TIMESTAMP '2024-02-01' + to_minutes(due_minute) AS fire_at,
       CASE WHEN schedule >= '12' THEN DATE '2024-02-01' ELSE DATE '2024-01-31' END AS export_date
FROM till_settings WHERE due_minute < 1440
