-- Two names are one edit apart if they are equal with a wildcard in one place of each.
-- uses: unit_prices
WITH names AS (
    SELECT product_name AS name, count(*) AS n
    FROM unit_prices WHERE length(product_name) >= 5 GROUP BY ALL
), patterns AS (
    SELECT name, n, left(name, place) AS head,
           unnest([substr(name, place + 1), substr(name, place + 2)]) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(name))) AS place FROM names)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.n AS lines_a, b.n AS lines_b
FROM patterns a JOIN patterns b USING (head, tail) WHERE a.name < b.name
