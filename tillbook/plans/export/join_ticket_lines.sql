SELECT t.device_id, t.id AS ticket_id, date_creation, date_update, user_id,
       t.is_annule AS ticket_flag, idx_element, article_id, libelle, quantite, mtt_total,
       l.is_annule AS line_flag
FROM pos_tickets t JOIN pos_lines l ON l.device_id = t.device_id AND l.mvm_caisse_id = t.id
