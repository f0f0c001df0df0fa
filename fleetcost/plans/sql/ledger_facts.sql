-- uses: ledger_clean, ledger_backfill_values, registry_values, registry_years
-- Monthly facts, applying backfill and registry fill line by line before the rollup.
WITH filled AS (
    SELECT l.row_seq, l.month, l.plate, l.amount, l.equip_type, l.brand, l.model, l.entry_type, l.fund,
           CASE WHEN b.equip_value <= 0 AND rv.equip_value IS NOT NULL THEN rv.equip_value ELSE b.equip_value END AS equip_value,
           CASE WHEN (l.manuf_year IS NULL OR l.manuf_year <= 0) AND ry.manuf_year IS NOT NULL THEN ry.manuf_year ELSE l.manuf_year END AS manuf_year,
           CASE WHEN (l.model_year IS NULL OR l.model_year <= 0) AND ry.model_year IS NOT NULL THEN ry.model_year ELSE l.model_year END AS model_year
    FROM ledger_clean l
    JOIN ledger_backfill_values b ON b.row_seq = l.row_seq
    LEFT JOIN registry_values rv ON rv.plate = l.plate
    LEFT JOIN registry_years ry ON ry.plate = l.plate
), g AS (
    SELECT month, plate,
           sum(amount) AS current_payment,
           max(equip_value) AS equip_value,
           arg_min(equip_type, row_seq) FILTER (WHERE equip_type IS NOT NULL) AS equip_type,
           arg_min(brand, row_seq) FILTER (WHERE brand IS NOT NULL) AS brand,
           arg_min(model, row_seq) FILTER (WHERE model IS NOT NULL) AS model,
           arg_min(manuf_year, row_seq) FILTER (WHERE manuf_year IS NOT NULL) AS manuf_year,
           arg_min(model_year, row_seq) FILTER (WHERE model_year IS NOT NULL) AS model_year,
           arg_min(entry_type, row_seq) FILTER (WHERE entry_type IS NOT NULL) AS entry_type,
           arg_min(fund, row_seq) FILTER (WHERE fund IS NOT NULL) AS fund
    FROM filled WHERE month IS NOT NULL
    GROUP BY month, plate
), a AS (
    SELECT *, CASE WHEN model_year > 0 THEN model_year ELSE manuf_year END AS fleet_year_base FROM g
), b AS (
    SELECT *, CASE WHEN 2025 - fleet_year_base BETWEEN 0 AND 80 THEN 2025 - fleet_year_base END AS age FROM a
)
SELECT month, plate, CAST(current_payment AS DECIMAL(38,6)) AS current_payment, equip_value, equip_type, brand, model,
       manuf_year, model_year, entry_type, fund, age,
       CASE WHEN age IS NULL THEN 'Não informado' WHEN age <= 2 THEN '0 a 2 anos' WHEN age <= 5 THEN '3 a 5 anos'
            WHEN age <= 8 THEN '6 a 8 anos' WHEN age <= 12 THEN '9 a 12 anos' ELSE '13+ anos' END AS age_bucket
FROM b
