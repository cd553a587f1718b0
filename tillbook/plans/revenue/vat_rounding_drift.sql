-- uses: valid_lines, vat_splits
WITH months AS (
    SELECT device_id, sale_month, vat_rate, count(*) AS n_lines,
           count(*) FILTER (s.net + s.vat <> s.gross) AS n_unbalanced,
           sum(s.net + s.vat - s.gross) AS imbalance, sum(s.vat) AS line_vat,
           (sum(mtt_total) * 10000)::HUGEINT * (vat_rate * 10000)::HUGEINT AS n,
           100 * (1000000 + (vat_rate * 10000)::HUGEINT) AS d
    FROM valid_lines JOIN vat_splits s USING (mtt_total)
    WHERE vat_rate IN (5.5, 10, 20) GROUP BY device_id, sale_month, vat_rate
)
SELECT * EXCLUDE (n, d), (sign(n) * ((2 * abs(n) + d) // (2 * d)))::DECIMAL(30,0) * 0.01 AS total_vat,
       line_vat - total_vat AS drift
FROM months
