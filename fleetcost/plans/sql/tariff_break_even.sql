-- uses: tariff_comparison
SELECT tariff_id, current_total, simulated_total,
       CASE WHEN simulated_total <> 0 THEN CAST(current_total AS DOUBLE) / CAST(simulated_total AS DOUBLE) END AS fee_scale
FROM tariff_comparison
