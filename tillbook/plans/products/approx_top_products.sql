-- uses: valid_lines
SELECT sale_month, product_name, count(*) AS n_lines,
       (sum(count(*)) OVER (PARTITION BY sale_month))::BIGINT AS month_lines
FROM valid_lines WHERE product_name IS NOT NULL GROUP BY sale_month, product_name
QUALIFY 100 * n_lines >= month_lines
