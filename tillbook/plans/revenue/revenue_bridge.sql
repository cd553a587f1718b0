-- uses: valid_lines
WITH months AS (
    SELECT device_id, sale_month, sum(gross) AS gross FROM valid_lines GROUP BY ALL
), sold AS (
    SELECT device_id, sale_month, article_id, sum(gross) AS g, (sum(quantite) * 1000)::HUGEINT AS q
    FROM valid_lines WHERE article_id IS NOT NULL AND mtt_total > 0 AND quantite > 0 GROUP BY ALL
), sold_before AS (
    SELECT device_id, (sale_month + INTERVAL 1 MONTH)::DATE AS sale_month, article_id, g AS g0, q AS q0
    FROM sold
), effects AS (
    SELECT device_id, sale_month,
           sum(sign(q - q0) * ((2 * abs(q - q0) * (g0 * 100)::HUGEINT + q0) // (2 * q0)))
               ::DECIMAL(32,0) * 0.01 AS volume,
           sum(g - g0) AS continued, sum(g) FILTER (q0 IS NULL) AS added,
           sum(-g0) FILTER (q IS NULL) AS dropped
    FROM sold FULL JOIN sold_before USING (device_id, sale_month, article_id) GROUP BY ALL
)
SELECT m.device_id, m.sale_month, p.gross AS previous_gross, m.gross,
       coalesce(volume, 0) AS volume_effect, coalesce(continued - volume, 0) AS price_effect,
       coalesce(added, 0) AS new_effect, coalesce(dropped, 0) AS dropped_effect,
       m.gross - p.gross - volume_effect - price_effect - new_effect - dropped_effect AS other_effect
FROM months m LEFT JOIN effects USING (device_id, sale_month)
JOIN months p ON p.device_id = m.device_id AND p.sale_month + INTERVAL 1 MONTH = m.sale_month
