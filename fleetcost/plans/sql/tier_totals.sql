-- uses: reprice_facts
SELECT tier, count(*) AS n_rows, sum(fee) AS simulated_revenue FROM reprice_facts GROUP BY tier
