-- uses: line_fates
WITH tickets AS (
    SELECT *, lag(date_creation IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY id) AS before,
           EXISTS (FROM pos_users u WHERE u.device_id = t.device_id AND u.id = t.user_id) AS known,
           EXISTS (FROM pos_lines l WHERE l.device_id = t.device_id AND mvm_caisse_id = t.id) AS used
    FROM pos_tickets t
), different AS (
    SELECT *, count(*) AS copies FROM line_fates GROUP BY ALL
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, mvm_caisse_id, idx_element) AS nth
    FROM different
)
SELECT device_id, count(id) AS n_tickets, count(id) FILTER (date_creation IS NULL) AS undated,
       count(*) FILTER (date_update < date_creation) AS updated_before_created,
       count(*) FILTER (date_creation < before) AS out_of_sequence,
       count(user_id) FILTER (NOT known) AS unknown_cashier,
       count(*) FILTER (NOT used) AS without_lines,
       coalesce(sum(copies), 0)::BIGINT AS n_lines,
       coalesce(sum(copies) FILTER (fate = 'orphan'), 0)::BIGINT AS orphan_lines,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_lines,
       coalesce(sum(copies) FILTER (coalesce(trim(libelle, ' '), '') = ''), 0)::BIGINT
           AS unlabelled_lines,
       coalesce(sum(copies) FILTER (coalesce(quantite, 0) = 0), 0)::BIGINT AS no_quantity_lines,
       count(*) FILTER (nth = 2 AND mvm_caisse_id IS NOT NULL AND idx_element IS NOT NULL)
           AS position_clashes
FROM (SELECT * FROM tickets UNION ALL BY NAME SELECT * FROM lines) GROUP BY device_id
