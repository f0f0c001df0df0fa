-- uses: reprice_facts
SELECT month, tier, count(*) AS n_rows, sum(current_payment) AS current_total, sum(fee) AS simulated_revenue
FROM reprice_facts GROUP BY month, tier
