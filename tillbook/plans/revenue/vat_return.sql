-- uses: uncancelled_lines, till_settings, vat_splits
WITH dated AS (
    SELECT device_id, vat_rate, mtt_total, s.gross, net, vat,
           CASE date_column WHEN 'date_creation' THEN date_creation
                            WHEN 'date_update' THEN date_update END AS sold_at
    FROM uncancelled_lines
    JOIN till_settings USING (device_id) JOIN vat_splits s USING (mtt_total, vat_rate)
)
SELECT device_id, period, vat_rate, count(*) AS n_lines, sum(gross) AS gross, sum(net) AS net,
       coalesce(sum(vat) FILTER (mtt_total > 0), 0) AS vat_collected,
       coalesce(sum(vat) FILTER (mtt_total < 0), 0) AS vat_refunded, sum(vat) AS vat_due
FROM (SELECT *, unnest([strftime(sold_at, '%Y-%m'), strftime(sold_at, '%Y-Q') || quarter(sold_at),
                        strftime(sold_at, '%Y')]) AS period
      FROM dated WHERE sold_at IS NOT NULL)
GROUP BY ALL
