-- uses: valid_lines
WITH tills AS (
    SELECT product_name, device_id, quantile_disc(unit_price, 0.5) AS till_price
    FROM valid_lines WHERE mtt_total > 0 AND quantite > 0 AND product_name IS NOT NULL GROUP BY ALL
)
SELECT *, till_price / nullif(fleet_price, 0) AS price_ratio
FROM (SELECT *, quantile_disc(till_price, 0.5) OVER (PARTITION BY product_name) AS fleet_price,
             count(*) OVER (PARTITION BY product_name) AS n_tills,
             rank() OVER (PARTITION BY product_name ORDER BY till_price) - 1 AS n_cheaper
      FROM tills)
WHERE n_tills >= 3
