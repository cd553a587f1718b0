WITH neighbours AS (
    SELECT device_id, lag(id) OVER till AS low, id AS high,
           lag(date_creation) OVER till AS before_ts, date_creation AS after_ts
    FROM pos_tickets WINDOW till AS (PARTITION BY device_id ORDER BY id)
    QUALIFY low + 1 < high
)
SELECT g.device_id, low + 1 AS first_missing, high - 1 AS last_missing, high - low - 1 AS n_missing,
       before_ts, after_ts, count(mvm_caisse_id) AS n_orphan_lines,
       coalesce(sum(mtt_total), 0) AS orphan_amount
FROM neighbours g
LEFT JOIN pos_lines l ON l.device_id = g.device_id AND mvm_caisse_id > low AND mvm_caisse_id < high
GROUP BY ALL
