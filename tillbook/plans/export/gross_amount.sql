SELECT device_id, mvm_caisse_id AS ticket_id, idx_element, mtt_total,
       round(mtt_total::DECIMAL(30,4), 2) AS TOTAL_TTC
FROM pos_lines
