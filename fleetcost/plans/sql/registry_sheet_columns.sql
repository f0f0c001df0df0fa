-- uses: registry_discovery
-- Per readable sheet of a discovered file: index of the plate, value and year headers.
WITH s AS (
    SELECT file_id, sheet_no, headers,
           list_reverse(list_transform(headers, lambda h: lower(regexp_replace(h, '{TRIM}', '', 'g')))) AS rh,
           len(headers) AS n
    FROM registry_sheets
    WHERE file_id IN (SELECT file_id FROM registry_discovery)
)
SELECT file_id, sheet_no, headers,
       coalesce(n + 1 - nullif(list_position(rh, 'placa'), 0),
                n + 1 - nullif(list_position(rh, 'license_plate'), 0),
                n + 1 - nullif(list_position(rh, 'license plate'), 0)) AS plate_idx,
       coalesce(n + 1 - nullif(list_position(rh, 'valor_equipamento'), 0),
                n + 1 - nullif(list_position(rh, 'valor equipamento'), 0),
                n + 1 - nullif(list_position(rh, 'equipment_value'), 0),
                n + 1 - nullif(list_position(rh, 'valor fipe'), 0),
                n + 1 - nullif(list_position(rh, 'fipe'), 0)) AS value_idx,
       coalesce(n + 1 - nullif(list_position(rh, 'ano fabricação'), 0),
                n + 1 - nullif(list_position(rh, 'ano fabricacao'), 0),
                n + 1 - nullif(list_position(rh, 'manufacture_year'), 0)) AS manuf_idx,
       coalesce(n + 1 - nullif(list_position(rh, 'ano modelo'), 0),
                n + 1 - nullif(list_position(rh, 'model_year'), 0)) AS model_idx
FROM s
