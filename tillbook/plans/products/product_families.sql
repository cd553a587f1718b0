-- uses: unit_prices
WITH RECURSIVE named AS (
    SELECT DISTINCT device_id, article_id, product_name FROM unit_prices WHERE article_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.product_name, b.product_name AS other
    FROM named a JOIN named b USING (device_id, article_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.product_name, links.other FROM reach JOIN links ON links.product_name = reach.other
), members AS (
    SELECT device_id, article_id,
           coalesce('named ' || min(other), 'alone ' || article_id || ' ' || device_id) AS family
    FROM named LEFT JOIN reach USING (product_name) GROUP BY device_id, article_id
)
SELECT device_id, article_id, first_value(device_id) OVER in_order AS family_device_id,
       first_value(article_id) OVER in_order AS family_article_id,
       count(*) OVER (PARTITION BY family) AS family_size,
       count(DISTINCT device_id) OVER (PARTITION BY family) AS family_tills
FROM members WINDOW in_order AS (PARTITION BY family ORDER BY device_id, article_id)
