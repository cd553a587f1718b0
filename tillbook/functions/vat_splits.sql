-- Gross, net and VAT of every amount at every rate in use. DuckDB divides decimals as doubles, so
-- the divisions are done on whole ten-thousandths.
-- uses: till_settings
WITH rated AS (
    SELECT mtt_total,
           unnest(list_distinct(list_concat(
               [5.5, 10, 20]::DECIMAL(7,4)[], (SELECT list(vat_rate) FROM till_settings)
           ))) AS vat_rate
    FROM (SELECT DISTINCT mtt_total FROM pos_lines)
), whole AS (
    SELECT *, abs(mtt_total::DECIMAL(30,4) * 10000)::HUGEINT AS a,
           (vat_rate * 10000)::HUGEINT AS r, 100 * (1000000 + r) AS d
    FROM rated
)
SELECT mtt_total, vat_rate,
       round(mtt_total::DECIMAL(30,4), 2)::DECIMAL(20,2) AS gross,
       (sign(mtt_total) * ((2 * a * 1000000 + d) // (2 * d)))::DECIMAL(20,0) * 0.01 AS net,
       (sign(mtt_total) * ((2 * a * r + d) // (2 * d)))::DECIMAL(20,0) * 0.01 AS vat
FROM whole
