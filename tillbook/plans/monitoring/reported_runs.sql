WITH reports AS (
    SELECT device_id, body ->> 'last_run' AS last_run, count(*) AS n_messages,
           min(ts) AS first_seen, max(ts) AS last_seen
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM pos_status)
    WHERE (body ->> 'state') IN ('waiting', 'running', 'stopped')
      AND json_type(body, '$.last_run') = 'VARCHAR' AND (body ->> 'last_run') <> 'never'
    GROUP BY ALL
), cut AS (
    SELECT *, regexp_extract(last_run, '(?s)^(scheduled|sync) (\d{4}-\d\d-\d\d): (.*)$',
                             ['kind', 'day', 'rest']) AS p
    FROM reports
), parsed AS (
    SELECT *,
           CASE WHEN TRY_CAST(p.day AS DATE) IS NULL OR p.day LIKE '0000%' THEN NULL
                WHEN regexp_full_match(p.rest, '(?s)export FAILED \(.*\)') THEN 'export_failed'
                WHEN regexp_full_match(p.rest, '(?s)rows=\d{1,9} upload=FAILED \(.*\)') THEN 'upload_error'
                WHEN regexp_full_match(p.rest, 'rows=\d{1,9} upload=OK http=\d{1,9}') THEN 'ok'
                WHEN regexp_full_match(p.rest, 'rows=\d{1,9} upload=FAILED http=\d{1,9}') THEN 'rejected' END AS outcome,
           CASE WHEN outcome IS NOT NULL THEN p END AS told
    FROM cut
)
SELECT device_id, last_run,
       coalesce(told.kind, CASE WHEN last_run LIKE 'reconcile @ %' THEN 'reconcile'
                                ELSE 'unreadable' END) AS kind,
       told.day::DATE AS export_date,
       TRY_CAST(regexp_extract(told.rest, '^rows=(\d+)', 1) AS BIGINT) AS n_rows,
       TRY_CAST(regexp_extract(told.rest, 'http=(\d+)$', 1) AS INT) AS http_status,
       CASE WHEN told.rest LIKE '%)' THEN told.rest[strpos(told.rest, '(') + 1:-2] END AS error,
       outcome, n_messages, first_seen, last_seen
FROM parsed
