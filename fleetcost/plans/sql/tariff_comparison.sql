-- uses: reprice_facts, tier_assignment
SELECT a.tariff_id, count(*) AS n_rows, sum(r.current_payment) AS current_total, sum(a.fee) AS simulated_total,
       sum(a.fee) - sum(r.current_payment) AS difference,
       CASE WHEN sum(r.current_payment) = 0 THEN 0.0
            ELSE 100.0 * CAST(sum(a.fee) - sum(r.current_payment) AS DOUBLE) / CAST(sum(r.current_payment) AS DOUBLE) END AS pct_change,
       count(*) FILTER (WHERE a.tier = 'Sem Valor Definido') AS n_unvalued,
       count(*) FILTER (WHERE a.tier = 'Fora da Faixa') AS n_outside
FROM reprice_facts r JOIN tier_assignment a ON a.month = r.month AND a.plate = r.plate
GROUP BY a.tariff_id
