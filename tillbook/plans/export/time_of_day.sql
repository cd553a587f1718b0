SELECT device_id, id AS ticket_id, date_creation AS VTE_DATE_HEURE,
       replace(strftime(date_creation, '%-H:%M:%S.%f'), '.000000', '') AS VTE_HEURE
FROM pos_tickets
