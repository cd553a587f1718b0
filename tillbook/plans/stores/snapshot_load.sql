WITH tickets AS (
    SELECT *, coalesce(date_creation::DATE::TEXT, 'undated') AS section FROM pos_tickets
), stored AS (
    SELECT 'pos_lines' AS source_table, coalesce(section, 'orphan') AS section, l.device_id, mtt_total
    FROM pos_lines l LEFT JOIN tickets t ON t.device_id = l.device_id AND t.id = l.mvm_caisse_id
    UNION ALL SELECT 'pos_tickets', section, device_id, NULL FROM tickets
    UNION ALL SELECT 'pos_users', 'all', device_id, NULL FROM pos_users
)
SELECT source_table, section, count(*) AS n_rows, count(DISTINCT device_id) AS n_tills,
       coalesce(sum(mtt_total), 0) AS amount
FROM stored GROUP BY ALL
