SELECT device_id, count(*) FILTER (part = 1) AS n_tickets, count(*) FILTER (part = 2) AS n_lines,
       count(*) FILTER (part = 3) AS n_users
FROM (SELECT device_id, 1 AS part FROM pos_tickets
      UNION ALL SELECT device_id, 2 FROM pos_lines
      UNION ALL SELECT device_id, 3 FROM pos_users)
GROUP BY device_id
