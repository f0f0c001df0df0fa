-- uses: reprice_facts, priced_base
WITH f AS (
    SELECT count(DISTINCT plate) AS plates,
           count(*) FILTER (WHERE equip_value > 0) AS valued_rows,
           coalesce(avg(CAST(equip_value AS DOUBLE)) FILTER (WHERE equip_value > 0), 0) AS mean_value,
           coalesce(sum(current_payment), 0) AS current_total,
           coalesce(sum(fee), 0) AS simulated_total,
           count(*) FILTER (WHERE difference < 0) AS cheaper,
           count(*) FILTER (WHERE difference > 0) AS dearer,
           count(*) FILTER (WHERE tier = 'Sem Valor Definido') AS unvalued
    FROM reprice_facts
), b AS (SELECT count(DISTINCT plate) AS plates_base FROM priced_base)
SELECT plates, plates_base, valued_rows, mean_value, current_total, simulated_total,
       simulated_total - current_total AS difference,
       CASE WHEN current_total = 0 THEN 0.0
            ELSE 100.0 * CAST(simulated_total - current_total AS DOUBLE) / CAST(current_total AS DOUBLE) END AS pct_change,
       cheaper, dearer, unvalued
FROM f, b
