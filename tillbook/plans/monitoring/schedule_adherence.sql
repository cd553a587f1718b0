-- uses: classed_runs
WITH days AS (
    SELECT c.device_id, day, count(run_id) AS n
    FROM (SELECT device_id, DATE '2024-01-01' + unnest(range(91))::INT AS day FROM pos_devices) c
    LEFT JOIN classed_runs r ON r.device_id = c.device_id AND ts::DATE = day AND kind = 'scheduled'
    GROUP BY ALL
), misses AS (
    SELECT device_id, count(*) AS length, min(day) AS first_day
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY device_id ORDER BY day))::INT AS stretch
          FROM days WHERE n = 0)
    GROUP BY device_id, stretch
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY length DESC, first_day) = 1
)
SELECT device_id, count(*) FILTER (n = 1) AS days_once, count(*) FILTER (n > 1) AS days_repeated,
       count(*) FILTER (n = 0) AS days_missed, coalesce(max(length), 0) AS longest_miss,
       max(first_day) AS longest_miss_from
FROM days LEFT JOIN misses USING (device_id) GROUP BY device_id
