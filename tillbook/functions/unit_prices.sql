-- Every line with its unit price and product name.
SELECT *,
       (sign(mtt_total) * sign(quantite)
        * ((20 * abs(mtt_total::DECIMAL(30,4) * 10000)::HUGEINT + abs(quantite * 1000)::HUGEINT)
           // nullif(2 * abs(quantite * 1000)::HUGEINT, 0)))::DECIMAL(22,0) * 0.01 AS unit_price,
       nullif(lower(trim(libelle, ' ')), '') AS product_name
FROM pos_lines
