SELECT * FROM pos_tickets WHERE coalesce(is_annule, 0) = 0
