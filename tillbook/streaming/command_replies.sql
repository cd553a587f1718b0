-- uses: decode_requests, status_request_answers, export_rows, till_settings
WITH counts AS (
    SELECT device_id, export_date, count(*) AS n FROM export_rows WHERE own GROUP BY ALL
), asked AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS export_date
    FROM decode_requests JOIN till_settings USING (device_id)
), lines AS (
    SELECT request_id, export_date, export_date || ': ' || CASE
               WHEN vat_rate IS NULL OR date_column IS NULL THEN 'export FAILED (invalid settings)'
               ELSE 'rows=' || coalesce(n, 0) || ' upload=' || CASE
                   WHEN NOT has_address THEN 'FAILED ([api] url is not configured)'
                   WHEN has_key THEN 'OK http=200' ELSE 'FAILED http=401' END END AS line
    FROM asked LEFT JOIN counts USING (device_id, export_date)
), reports AS (
    SELECT request_id, string_agg(line, chr(10) ORDER BY export_date DESC) AS body,
           count(*) FILTER (line LIKE '%200') AS n_ok
    FROM lines GROUP BY ALL
), statuses AS (
    SELECT request_id, array_to_string(list_transform(
        regexp_extract_all(printf(
            '{"device_id": %s, "state": %s, "schedule": %s, "last_run": %s, "timestamp": "%s"}',
            to_json(device_id), to_json(state), to_json(schedule), to_json(last_run),
            strftime(ts, '%Y-%m-%d %H:%M:%S')), '(?s).'),
        lambda c: CASE WHEN unicode(c) < 127 THEN c
                       WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                       ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024,
                                   56320 + unicode(c) % 1024) END), '') AS status
    FROM status_request_answers
)
SELECT request_id, device_id, ts, action,
       coalesce(reply, status, CASE action WHEN 'sync' THEN body ELSE
           'reconcile: ok=' || n_ok || ' failed=' || (30 - n_ok) || chr(10) || body END) AS reply
FROM decode_requests JOIN pos_devices USING (device_id)
LEFT JOIN reports USING (request_id) LEFT JOIN statuses USING (request_id)
