-- uses: uncancelled_lines
WITH sides AS (
    SELECT device_id, date_creation::DATE AS sale_date, date_update::DATE AS other, gross, true AS made
    FROM uncancelled_lines
    UNION ALL
    SELECT device_id, date_update::DATE, date_creation::DATE, gross, false FROM uncancelled_lines
)
SELECT device_id, sale_date, coalesce(sum(gross) FILTER (made), 0) AS gross_by_creation,
       coalesce(sum(gross) FILTER (NOT made), 0) AS gross_by_update,
       coalesce(sum(gross) FILTER (made AND other <> sale_date), 0) AS moved_out,
       coalesce(sum(gross) FILTER (made AND other IS NULL), 0) AS lost,
       coalesce(sum(gross) FILTER (NOT made AND other IS DISTINCT FROM sale_date), 0) AS moved_in
FROM sides WHERE sale_date IS NOT NULL GROUP BY ALL
