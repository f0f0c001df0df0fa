-- Typed ledger lines, one per row_seq.
SELECT row_seq, file_id, month_label AS month,
       coalesce(upper(plate_t), 'NAN') AS plate,
       CAST(coalesce(CASE WHEN regexp_matches(amount_t, '{NUM}') THEN TRY_CAST(amount_t AS DECIMAL(38,6)) END, 0) AS DECIMAL(38,6)) AS amount,
       CAST(coalesce(CASE WHEN regexp_matches(value_t, '{NUM}') THEN TRY_CAST(value_t AS DECIMAL(38,6)) END, 0) AS DECIMAL(38,6)) AS equip_value,
       CASE WHEN type_t IS NULL OR type_t IN ('', 'NAN', 'NONE') THEN 'DESCONHECIDO'
            WHEN contains(type_t, 'CAV') THEN 'CAVALO'
            WHEN contains(type_t, 'CARRETA') OR contains(type_t, 'SEMI') THEN 'CARRETA'
            ELSE type_t END AS equip_type,
       coalesce(brand, 'Desconhecido') AS brand,
       coalesce(model, 'Desconhecido') AS model,
       CASE WHEN regexp_matches(manuf_t, '{NUM}') THEN TRY_CAST(manuf_t AS DOUBLE) END AS manuf_year,
       CASE WHEN regexp_matches(model_year_t, '{NUM}') THEN TRY_CAST(model_year_t AS DOUBLE) END AS model_year,
       coalesce(entry_type, 'Desconhecido') AS entry_type,
       fund
FROM (
    SELECT *,
           regexp_replace(plate, '{TRIM}', '', 'g') AS plate_t,
           regexp_replace(amount, '{TRIM}', '', 'g') AS amount_t,
           regexp_replace(equip_value, '{TRIM}', '', 'g') AS value_t,
           upper(regexp_replace(equip_type, '{TRIM}', '', 'g')) AS type_t,
           regexp_replace(manuf_year, '{TRIM}', '', 'g') AS manuf_t,
           regexp_replace(model_year, '{TRIM}', '', 'g') AS model_year_t
    FROM (SELECT DISTINCT ON (row_seq) * FROM ledger_entries)
)
