-- uses: reprice_facts
SELECT fund, count(*) AS n_rows, sum(current_payment) AS current_total, sum(fee) AS simulated_total,
       sum(fee) - sum(current_payment) AS difference,
       CASE WHEN sum(current_payment) = 0 THEN 0.0
            ELSE 100.0 * CAST(sum(fee) - sum(current_payment) AS DOUBLE) / CAST(sum(current_payment) AS DOUBLE) END AS pct_change
FROM reprice_facts GROUP BY fund
