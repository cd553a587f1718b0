SELECT * FROM pos_tickets WHERE date_creation::DATE = DATE '2024-01-15'
