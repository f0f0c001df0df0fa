-- uses: ledger_facts
WITH billed AS (
    SELECT month, count(*) FILTER (WHERE fund = 'FAP' AND equip_type = 'CAVALO') AS tractors_billed,
           coalesce(sum(current_payment) FILTER (WHERE fund = 'FAP'), 0) AS total_billed
    FROM ledger_facts GROUP BY month
)
SELECT coalesce(b.month, i.month_label) AS month, i.tractors, coalesce(tractors_billed, 0) AS tractors_billed,
       i.tractors - coalesce(tractors_billed, 0) AS tractor_gap, i.shared_total,
       coalesce(total_billed, 0) AS total_billed, i.shared_total - coalesce(total_billed, 0) AS cost_gap
FROM billed b FULL JOIN invoice_inputs i ON i.month_label = b.month
