-- Valid lines, dated by creation and split at 10%.
-- uses: uncancelled_lines, vat_splits
SELECT l.*, s.net, s.vat, date_creation::DATE AS sale_date,
       date_trunc('month', date_creation)::DATE AS sale_month
FROM uncancelled_lines l
JOIN vat_splits s ON s.mtt_total = l.mtt_total AND s.vat_rate = 10
WHERE date_creation IS NOT NULL
