-- uses: registry_conform
-- Typed registry rows with the plate test applied.
SELECT file_id, sheet_no, row_no, plate, equip_value, manuf_year, model_year,
       plate NOT IN ('', 'NAN', 'NONE', 'TOTAL', 'PLACA') AS real_plate
FROM (
    SELECT file_id, sheet_no, row_no,
           coalesce(upper(regexp_replace(plate_text, '{TRIM}', '', 'g')), 'NAN') AS plate,
           CASE WHEN regexp_matches(regexp_replace(value_text, '{TRIM}', '', 'g'), '{NUM}')
                THEN TRY_CAST(regexp_replace(value_text, '{TRIM}', '', 'g') AS DECIMAL(38,6)) END AS equip_value,
           CASE WHEN regexp_matches(regexp_replace(manuf_text, '{TRIM}', '', 'g'), '{NUM}')
                THEN TRY_CAST(regexp_replace(manuf_text, '{TRIM}', '', 'g') AS DOUBLE) END AS manuf_year,
           CASE WHEN regexp_matches(regexp_replace(model_text, '{TRIM}', '', 'g'), '{NUM}')
                THEN TRY_CAST(regexp_replace(model_text, '{TRIM}', '', 'g') AS DOUBLE) END AS model_year
    FROM registry_conform
)
