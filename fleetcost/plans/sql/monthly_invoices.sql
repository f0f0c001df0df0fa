-- uses: ledger_facts
SELECT m.month, CAST(coalesce(i.tractors, 0) AS INTEGER) AS tractors,
       CAST(coalesce(i.shared_total, 0) AS DECIMAL(18,2)) AS shared_total,
       CAST(coalesce(i.participation, 0) AS DECIMAL(18,2)) AS participation,
       CASE WHEN coalesce(i.tractors, 0) > 0
            THEN CAST(coalesce(i.shared_total, 0) + coalesce(i.participation, 0) AS DOUBLE) / i.tractors
            ELSE 0.0 END AS invoice_amount
FROM (SELECT DISTINCT month FROM ledger_facts) m
LEFT JOIN invoice_inputs i ON i.month_label = m.month
