-- uses: classed_runs
SELECT run_id, device_id, outcome, is_ok, result FROM classed_runs
