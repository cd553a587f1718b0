-- Each till's effective settings.
SELECT device_id,
       CASE WHEN tva IS NULL THEN 10
            WHEN regexp_full_match(trim(tva, ' '), '[0-9]{1,2}(\.[0-9]{1,4})?')
            THEN trim(tva, ' ')::DECIMAL(7,4) END::DECIMAL(7,4) AS vat_rate,
       CASE WHEN date_col IS NULL THEN 'date_creation'
            WHEN trim(date_col, ' ') IN ('date_creation', 'date_update')
            THEN trim(date_col, ' ') END AS date_column,
       coalesce(trim(schedule_time, ' '), '23:30') AS typed_schedule,
       NOT regexp_full_match(typed_schedule, '[0-9]{2}:[0-9]{2}') AS bad_schedule,
       CASE WHEN bad_schedule THEN '23:30' ELSE typed_schedule END AS schedule,
       schedule[1:2]::INT * 60 + schedule[4:5]::INT AS due_minute,
       NOT regexp_full_match(coalesce(trim(heartbeat, ' '), '300'), '[+-]?[0-9]{1,9}') AS bad_heartbeat,
       CASE WHEN bad_heartbeat OR heartbeat IS NULL THEN 300
            ELSE greatest(30, trim(heartbeat, ' ')::INT) END AS heartbeat_seconds,
       coalesce(trim(api_url, ' '), '') NOT IN ('', 'CHANGE_ME') AS has_address,
       coalesce(trim(api_key, ' '), '') <> '' AS has_key
FROM pos_devices
