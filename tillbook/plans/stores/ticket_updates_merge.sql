SELECT device_id, id, date_creation, date_update, user_id, is_annule, update_id,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN bool_or(update_id IS NULL) OVER (PARTITION BY device_id, id) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (SELECT * FROM pos_tickets UNION ALL BY NAME SELECT * FROM pos_ticket_updates)
QUALIFY row_number() OVER (PARTITION BY device_id, id ORDER BY update_id DESC NULLS LAST) = 1
