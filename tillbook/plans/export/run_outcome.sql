-- uses: classed_runs
SELECT r.*, is_ok AS ok, result FROM pos_runs r JOIN classed_runs USING (run_id)
