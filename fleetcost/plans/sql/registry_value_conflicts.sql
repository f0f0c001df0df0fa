-- uses: registry_rows
SELECT plate, count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
       min(equip_value) AS min_value, max(equip_value) AS max_value
FROM registry_rows WHERE real_plate AND equip_value > 0
GROUP BY plate HAVING min(equip_value) <> max(equip_value)
