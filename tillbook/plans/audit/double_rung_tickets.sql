-- uses: valid_lines
WITH baskets AS (
    SELECT device_id, ticket_id, user_id, date_creation, count(*) AS n_lines, sum(gross) AS gross,
           list_sort(list((article_id, libelle, quantite, mtt_total))) AS basket
    FROM valid_lines GROUP BY ALL
)
SELECT device_id, ticket_id, lag(ticket_id) OVER alike AS previous_ticket_id, date_creation, n_lines,
       gross
FROM baskets
WINDOW alike AS (PARTITION BY device_id, user_id, basket ORDER BY date_creation, ticket_id)
QUALIFY date_creation <= lag(date_creation) OVER alike + INTERVAL 60 SECOND
