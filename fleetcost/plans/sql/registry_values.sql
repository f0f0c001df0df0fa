-- uses: registry_rows
SELECT plate, max(equip_value) AS equip_value
FROM registry_rows WHERE real_plate AND equip_value > 0
GROUP BY plate
