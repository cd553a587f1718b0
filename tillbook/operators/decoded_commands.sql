-- Every request row with its command. The payload's hexadecimal is cut into valid UTF-8 sequences
-- and the longest beginnings of invalid ones, which become U+FFFD. Python's notation is right
-- only for plain values.
WITH texts AS (
    SELECT payload, array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..'),
        lambda sequence: coalesce(try(decode(unhex(sequence))), chr(65533))), '') AS text
    FROM (SELECT DISTINCT payload FROM pos_requests)
), objects AS (
    SELECT payload, CASE WHEN json_valid(text) THEN text ELSE '{}' END AS text FROM texts
), members AS (
    SELECT payload, arg_max(CASE m.type WHEN 'VARCHAR' THEN m.value ->> '$' ELSE list_reduce(
        [['"', ''''], [',', ', '], [':', ': '], ['true', 'True'], ['false', 'False'], ['null', 'None']],
        lambda done, swap: [replace(done[1], swap[1], swap[2])], [coalesce(m.value::TEXT, 'null')]
    )[1] END, m.id) AS cmd
    FROM objects, json_each(text) m
    WHERE m.key = 'cmd'
    GROUP BY payload
)
SELECT request_id, device_id, ts, coalesce(cmd, '') AS cmd,
       CASE WHEN cmd IN ('status', 'sync', 'reconcile') THEN cmd ELSE 'unknown' END AS action
FROM pos_requests LEFT JOIN members USING (payload)
