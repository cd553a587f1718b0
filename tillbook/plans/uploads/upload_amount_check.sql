-- uses: upload_records, till_settings
SELECT upload_id, device_id, count(*) AS n_records, count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (abs(TOTAL_HT + TOTAL_TVA - TOTAL_TTC) > 0.01) AS n_bad_split, vat_rate,
       CASE WHEN vat_rate IS NOT NULL THEN count(*) FILTER (complete AND
           abs(TOTAL_HT * (100 + vat_rate) - TOTAL_TTC * 100) > 0.01 * (100 + vat_rate))
       END AS n_other_rate,
       100 * sum(TOTAL_TVA) FILTER (complete) / nullif(sum(TOTAL_HT) FILTER (complete), 0)
           AS implied_rate
FROM (SELECT *, TOTAL_TTC + TOTAL_HT + TOTAL_TVA IS NOT NULL AS complete FROM upload_records)
LEFT JOIN till_settings USING (device_id)
GROUP BY upload_id, device_id, vat_rate
