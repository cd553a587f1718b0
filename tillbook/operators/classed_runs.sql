-- Each run once, with its outcome and texts.
SELECT *,
       CASE WHEN n_rows IS NULL THEN 'export_failed' WHEN http_status IS NULL THEN 'upload_error'
            WHEN http_status BETWEEN 200 AND 299 THEN 'ok' ELSE 'rejected' END AS outcome,
       outcome = 'ok' AS is_ok,
       export_date || ': ' || CASE outcome
           WHEN 'export_failed' THEN concat('export FAILED (', error, ')')
           WHEN 'upload_error' THEN concat('rows=', n_rows, ' upload=FAILED (', error, ')')
           WHEN 'ok' THEN concat('rows=', n_rows, ' upload=OK http=', http_status)
           ELSE concat('rows=', n_rows, ' upload=FAILED http=', http_status) END AS result,
       CASE kind WHEN 'reconcile' THEN strftime(ts, 'reconcile @ %Y-%m-%d %H:%M:%S')
                 ELSE kind || ' ' || result END AS last_run,
       row_number() OVER (PARTITION BY device_id ORDER BY ts, run_id) AS place
FROM (SELECT DISTINCT * FROM pos_runs)
