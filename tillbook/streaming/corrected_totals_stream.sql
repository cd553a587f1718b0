-- uses: ticket_updates_merge
SELECT t.device_id, date_creation::DATE AS sale_date, count(DISTINCT id) AS n_tickets,
       count(*) AS n_lines, sum(round(mtt_total::DECIMAL(30,4), 2)) AS gross
FROM ticket_updates_merge t JOIN pos_lines l ON l.device_id = t.device_id AND l.mvm_caisse_id = t.id
WHERE coalesce(t.is_annule, 0) = 0 AND coalesce(l.is_annule, 0) = 0 AND mtt_total <> 0
  AND date_creation IS NOT NULL
GROUP BY ALL
