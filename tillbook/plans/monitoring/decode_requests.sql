-- uses: decoded_commands
SELECT DISTINCT *,
       ts::DATE - CASE action WHEN 'sync' THEN 0 WHEN 'reconcile' THEN 30 END AS first_day,
       ts::DATE - CASE action WHEN 'sync' THEN 0 WHEN 'reconcile' THEN 1 END AS last_day,
       CASE action WHEN 'unknown' THEN 'unknown command: ' || cmd END AS reply
FROM decoded_commands
