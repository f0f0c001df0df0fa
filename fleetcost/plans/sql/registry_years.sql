-- uses: registry_rows
SELECT plate, max(manuf_year) AS manuf_year, max(model_year) AS model_year
FROM registry_rows WHERE real_plate AND (manuf_year IS NOT NULL OR model_year IS NOT NULL)
GROUP BY plate
