-- uses: classed_runs, till_settings
SELECT *, array_to_string(list_transform(
    regexp_extract_all(printf(
        '{"device_id": %s, "state": %s, "schedule": %s, "last_run": %s, "timestamp": "%s"}',
        to_json(device_id), to_json(state), to_json(schedule), to_json(last_run),
        strftime(status_ts, '%Y-%m-%d %H:%M:%S')), '(?s).'),
    lambda c: if(unicode(c) < 127, c, printf('\u%04x', unicode(c)))), '') AS status_json
FROM (SELECT device_id, 'waiting' AS state, typed_schedule AS schedule,
             coalesce(arg_max(last_run, place), 'never') AS last_run,
             coalesce(max(ts), TIMESTAMP '2024-01-01') AS status_ts
      FROM till_settings LEFT JOIN classed_runs USING (device_id) GROUP BY device_id, typed_schedule)
