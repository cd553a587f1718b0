-- uses: valid_lines
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, article_id) AS n,
           count(DISTINCT ticket_id) OVER (PARTITION BY device_id) AS n_all
    FROM (SELECT DISTINCT device_id, ticket_id, article_id
          FROM valid_lines WHERE mtt_total > 0 AND article_id IS NOT NULL)
)
SELECT device_id, a.article_id AS article_a, b.article_id AS article_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b, n_both / a.n AS confidence_a_to_b, n_both / b.n AS confidence_b_to_a,
       n_both * a.n_all / (a.n * b.n) AS lift
FROM items a JOIN items b USING (device_id, ticket_id)
WHERE a.article_id < b.article_id
GROUP BY device_id, a.article_id, b.article_id, a.n, b.n, a.n_all HAVING count(*) >= 3
