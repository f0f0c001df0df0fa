-- uses: ledger_facts, ledger_clean, registry_values
WITH own AS (SELECT month, plate, max(equip_value) AS own_max FROM ledger_clean GROUP BY month, plate),
plate AS (SELECT plate, max(equip_value) AS plate_max FROM ledger_clean GROUP BY plate)
SELECT f.month, f.plate,
       CASE WHEN o.own_max > 0 THEN 'line' WHEN p.plate_max > 0 THEN 'ledger'
            WHEN rv.plate IS NOT NULL THEN 'registry' ELSE 'none' END AS value_source,
       f.equip_value
FROM ledger_facts f
JOIN own o ON o.month = f.month AND o.plate = f.plate
JOIN plate p ON p.plate = f.plate
LEFT JOIN registry_values rv ON rv.plate = f.plate
