-- Level by level: a set is extended by a later name, keeping the baskets that hold both.
-- uses: valid_lines
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY device_id, ticket_id) AS basket, product_name
    FROM valid_lines WHERE mtt_total > 0 AND product_name IS NOT NULL
), fleet AS (
    SELECT count(DISTINCT basket) AS n_all FROM items
), sets AS (
    SELECT [product_name] AS product_names, list(basket) AS baskets FROM items GROUP BY product_name
    UNION ALL
    SELECT list_append(product_names, product_name), list(basket)
    FROM (SELECT product_names, unnest(baskets) AS basket FROM sets) JOIN items USING (basket)
    WHERE product_name > product_names[-1]
    GROUP BY product_names, product_name
    HAVING count(*) >= 5 AND 500 * count(*) >= (SELECT n_all FROM fleet)
)
SELECT product_names, len(product_names)::INT AS set_size, len(baskets) AS n_baskets,
       len(baskets) / (SELECT n_all FROM fleet) AS support
FROM sets WHERE len(product_names) >= 2
