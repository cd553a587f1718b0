-- uses: day_gross
WITH judged AS (
    SELECT d.device_id, d.sale_date, d.gross,
           list_sort(list(h.gross))[(count(*) + 1) // 2] AS usual_gross, count(*) AS n_history
    FROM day_gross d JOIN day_gross h
      ON h.device_id = d.device_id AND d.sale_date - h.sale_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT *, CASE WHEN gross >= 3 * usual_gross THEN 'high'
               WHEN 3 * gross <= usual_gross THEN 'low' END AS direction
FROM judged WHERE n_history >= 4 AND usual_gross > 0 AND direction IS NOT NULL
