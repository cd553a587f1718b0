-- uses: classed_runs
SELECT ts::DATE AS run_date, kind, count(*) AS attempts, count(*) FILTER (is_ok) AS n_ok,
       count(*) FILTER (outcome = 'export_failed') AS n_export_failed,
       count(*) FILTER (outcome = 'upload_error') AS n_upload_error,
       count(*) FILTER (outcome = 'rejected') AS n_rejected, n_ok / attempts AS ok_share,
       count(DISTINCT device_id) AS n_tills,
       count(DISTINCT device_id) FILTER (NOT is_ok) AS n_tills_failing,
       coalesce(sum(n_rows) FILTER (is_ok), 0)::BIGINT AS rows_delivered
FROM classed_runs GROUP BY run_date, kind
