-- uses: registry_values, registry_years
SELECT coalesce(v.plate, y.plate) AS plate, v.equip_value, y.manuf_year, y.model_year
FROM registry_values v FULL OUTER JOIN registry_years y ON v.plate = y.plate
