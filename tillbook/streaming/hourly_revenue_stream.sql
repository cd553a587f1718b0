-- uses: valid_lines
SELECT device_id, date_trunc('hour', date_creation) AS hour_start, count(*) AS n_lines,
       sum(gross) AS gross, sum(net) AS net, sum(vat) AS vat
FROM valid_lines GROUP BY ALL
