-- uses: valid_lines
WITH articles AS (
    SELECT device_id, sale_month, article_id, sum(l.gross) AS gross,
           coalesce(sum(quantite), 0) AS quantity, count(*) AS n_lines,
           sum(sum(l.gross)) OVER (PARTITION BY device_id, sale_month) AS total
    FROM valid_lines l WHERE article_id IS NOT NULL GROUP BY device_id, sale_month, article_id
)
SELECT device_id, sale_month,
       (row_number() OVER (PARTITION BY device_id, sale_month ORDER BY gross DESC, article_id))::INT
           AS sales_rank,
       article_id, gross, quantity, n_lines, CASE WHEN total > 0 THEN gross / total END AS gross_share
FROM articles QUALIFY sales_rank <= 10
