SELECT * FROM pos_lines WHERE coalesce(is_annule, 0) = 0
