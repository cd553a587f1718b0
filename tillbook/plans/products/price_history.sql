-- uses: valid_lines
WITH days AS (
    SELECT device_id, article_id, sale_date, unit_price
    FROM valid_lines WHERE mtt_total > 0 AND quantite > 0 AND article_id IS NOT NULL
    GROUP BY device_id, article_id, sale_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY device_id, article_id, sale_date
                               ORDER BY count(*) DESC, unit_price DESC) = 1
), periods AS (
    SELECT device_id, article_id, unit_price, min(sale_date) AS valid_from, count(*) AS selling_days
    FROM (SELECT *, row_number() OVER (PARTITION BY device_id, article_id ORDER BY sale_date)
                  - row_number() OVER (PARTITION BY device_id, article_id, unit_price
                                       ORDER BY sale_date) AS period FROM days)
    GROUP BY device_id, article_id, unit_price, period
)
SELECT device_id, article_id, valid_from, lead(valid_from) OVER article AS valid_until, unit_price,
       lag(unit_price) OVER article AS previous_price, selling_days
FROM periods WINDOW article AS (PARTITION BY device_id, article_id ORDER BY valid_from)
