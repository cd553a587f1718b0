-- uses: line_fates
SELECT device_id, fate, count(*) AS n_lines, coalesce(sum(mtt_total), 0) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS line_share
FROM line_fates GROUP BY device_id, fate
