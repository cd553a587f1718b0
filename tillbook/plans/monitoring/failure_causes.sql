-- uses: classed_runs
SELECT outcome,
       CASE outcome WHEN 'rejected' THEN 'http ' || http_status
            ELSE regexp_replace(regexp_split_to_array(coalesce(error, ''), '[\r\n]')[1],
                                '[0-9]+', '#', 'g') END AS cause,
       count(*) AS n_runs, count(DISTINCT device_id) AS n_tills, min(ts) AS first_ts,
       max(ts) AS last_ts, min(run_id) AS example_run_id
FROM classed_runs WHERE NOT is_ok GROUP BY ALL
