-- uses: vat_splits
SELECT device_id, mvm_caisse_id AS ticket_id, idx_element, l.mtt_total, net AS TOTAL_HT
FROM pos_lines l LEFT JOIN vat_splits s ON s.mtt_total = l.mtt_total AND vat_rate = 10
