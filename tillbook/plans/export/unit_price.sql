-- uses: unit_prices
SELECT device_id, mvm_caisse_id AS ticket_id, idx_element, mtt_total, quantite,
       unit_price AS VTE_PRIX_DE_VENTE
FROM unit_prices
