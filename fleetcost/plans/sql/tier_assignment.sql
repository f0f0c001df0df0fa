-- uses: ledger_facts, tariff_validation
-- Every fact under every tariff with a valid tier; first match by rank.
WITH tariffs AS (SELECT DISTINCT tariff_id FROM tariff_validation WHERE valid),
matches AS (
    SELECT f.month, f.plate, v.tariff_id, arg_min(v.label, v.rank) AS tier, arg_min(v.fee, v.rank) AS fee
    FROM ledger_facts f
    JOIN tariff_validation v ON v.valid AND v.start <= f.equip_value AND (v."end" IS NULL OR f.equip_value <= v."end")
    WHERE f.equip_value > 0
    GROUP BY f.month, f.plate, v.tariff_id
)
SELECT t.tariff_id, f.month, f.plate, f.equip_value,
       CASE WHEN f.equip_value IS NULL OR f.equip_value <= 0 THEN 'Sem Valor Definido'
            ELSE coalesce(m.tier, 'Fora da Faixa') END AS tier,
       CAST(CASE WHEN f.equip_value IS NULL OR f.equip_value <= 0 THEN 0 ELSE coalesce(m.fee, 0) END AS DECIMAL(38,6)) AS fee
FROM ledger_facts f CROSS JOIN tariffs t
LEFT JOIN matches m ON m.month = f.month AND m.plate = f.plate AND m.tariff_id = t.tariff_id
