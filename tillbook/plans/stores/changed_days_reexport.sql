-- uses: ticket_updates_merge, unit_prices, vat_splits
WITH tickets AS (
    SELECT false AS is_after, * FROM pos_tickets
    UNION ALL SELECT true, * EXCLUDE (update_id, origin) FROM ticket_updates_merge
), compared AS (
    SELECT t.device_id, date_creation, article_id, libelle, quantite, unit_price, gross, net, vat,
           t.id, login, count(*) FILTER (NOT is_after) AS n_before,
           count(*) FILTER (is_after) AS n_after
    FROM tickets t
    JOIN unit_prices l ON l.device_id = t.device_id AND l.mvm_caisse_id = t.id
    JOIN vat_splits s ON s.mtt_total = l.mtt_total AND vat_rate = 10
    LEFT JOIN pos_users u ON u.device_id = t.device_id AND u.id = t.user_id
    WHERE coalesce(t.is_annule, 0) = 0 AND coalesce(l.is_annule, 0) = 0 AND l.mtt_total <> 0
      AND date_creation IS NOT NULL
    GROUP BY ALL
)
SELECT device_id, date_creation::DATE AS export_date, sum(n_before)::BIGINT AS rows_before,
       sum(n_after)::BIGINT AS rows_after, sum(gross * n_before) AS gross_before,
       sum(gross * n_after) AS gross_after
FROM compared GROUP BY ALL HAVING bool_or(n_before <> n_after)
