-- Valid lines and revenue per till and day.
-- uses: valid_lines
SELECT device_id, sale_date, count(*) AS n_lines, sum(gross) AS gross FROM valid_lines GROUP BY ALL
