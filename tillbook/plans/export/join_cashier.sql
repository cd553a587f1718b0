SELECT t.device_id, t.id AS ticket_id, user_id, login
FROM pos_tickets t LEFT JOIN pos_users u ON u.device_id = t.device_id AND u.id = t.user_id
