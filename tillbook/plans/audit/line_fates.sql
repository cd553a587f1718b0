-- Every line with the first fate that applies to it.
SELECT l.*,
       CASE WHEN t.id IS NULL THEN 'orphan' WHEN date_creation IS NULL THEN 'undated'
            WHEN t.is_annule <> 0 THEN 'ticket_cancelled' WHEN l.is_annule <> 0 THEN 'line_cancelled'
            WHEN mtt_total IS NULL THEN 'no_amount' WHEN mtt_total = 0 THEN 'zero_amount'
            ELSE 'exported' END AS fate
FROM pos_lines l LEFT JOIN pos_tickets t ON t.device_id = l.device_id AND t.id = l.mvm_caisse_id
