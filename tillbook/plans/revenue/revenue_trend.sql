-- uses: day_gross
WITH calendar AS (
    SELECT device_id, DATE '2024-01-01' + unnest(range(91))::INT AS sale_date
    FROM (SELECT DISTINCT device_id FROM day_gross
          WHERE sale_date BETWEEN '2024-01-01' AND '2024-03-31')
), days AS (
    SELECT device_id, sale_date, coalesce(d.gross, 0) AS gross,
           CASE WHEN sale_date >= '2024-01-07' THEN sum(coalesce(d.gross, 0)) OVER (
               PARTITION BY device_id ORDER BY sale_date ROWS 6 PRECEDING) END AS gross_7d
    FROM calendar LEFT JOIN day_gross d USING (device_id, sale_date)
)
SELECT d.*, CASE WHEN e.gross_7d > 0 THEN (d.gross_7d - e.gross_7d) / e.gross_7d END AS weekly_growth,
       sum(d.gross) OVER (PARTITION BY d.device_id, month(d.sale_date) ORDER BY d.sale_date)
           AS month_to_date
FROM days d LEFT JOIN days e ON e.device_id = d.device_id AND e.sale_date = d.sale_date - 7
