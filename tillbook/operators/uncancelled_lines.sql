-- Lines with an amount on live tickets, dated or not, beside their ticket and cashier.
-- uses: unit_prices
SELECT l.* EXCLUDE (mvm_caisse_id, is_annule), t.id AS ticket_id, t.date_creation, t.date_update,
       t.user_id, u.login, round(l.mtt_total::DECIMAL(30,4), 2)::DECIMAL(20,2) AS gross
FROM unit_prices l
JOIN pos_tickets t ON t.device_id = l.device_id AND t.id = l.mvm_caisse_id
LEFT JOIN pos_users u ON u.device_id = t.device_id AND u.id = t.user_id
WHERE coalesce(t.is_annule, 0) = 0 AND coalesce(l.is_annule, 0) = 0 AND l.mtt_total <> 0
