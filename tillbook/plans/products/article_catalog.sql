-- uses: valid_lines
SELECT device_id, article_id,
       last(libelle ORDER BY date_creation, ticket_id, libelle) FILTER (trim(libelle, ' ') <> '')
           AS current_label,
       count(DISTINCT libelle) FILTER (trim(libelle, ' ') <> '') AS n_labels,
       min(date_creation) AS first_sold, max(date_creation) AS last_sold, count(*) AS n_lines
FROM valid_lines WHERE article_id IS NOT NULL GROUP BY ALL
