-- uses: priced_base
-- Every (saved filter, base row) pair with whether the filter keeps the row.
WITH j AS (
    SELECT f.filter_set, f.filter_id, f.operator, f.selected, f.query, b.month, b.plate,
           CASE f.field WHEN 'YEAR' THEN b.year WHEN 'MONTH' THEN b.month WHEN 'EQUIPMENT_TYPE' THEN b.equip_type
                WHEN 'EQUIPMENT_BRAND' THEN b.brand WHEN 'EQUIPMENT_MODEL' THEN b.model
                WHEN 'EQUIP_VAL_BUCKET' THEN b.tier WHEN 'LICENSE_PLATE' THEN b.plate WHEN 'FUNDO' THEN b.fund
                WHEN 'ENTRY_TYPE' THEN b.entry_type END AS v,
           f.field IN ('YEAR', 'MONTH', 'EQUIPMENT_TYPE', 'EQUIPMENT_BRAND', 'EQUIPMENT_MODEL', 'EQUIP_VAL_BUCKET',
                       'LICENSE_PLATE', 'FUNDO', 'ENTRY_TYPE') AS known,
           regexp_replace(coalesce(f.query, ''), '{TRIM}', '', 'g') AS q
    FROM priced_base b CROSS JOIN report_filters f
), m AS (
    SELECT *, coalesce((v IS NOT NULL AND list_contains(selected, v))
                       OR (v IS NULL AND list_count(selected) < len(selected)), false) AS listed
    FROM j
)
SELECT filter_set, filter_id, operator, month, plate,
       CASE WHEN NOT known THEN true
            WHEN operator = 'in' THEN selected IS NULL OR listed
            WHEN operator = 'not in' THEN selected IS NULL OR len(selected) = 0 OR NOT listed
            WHEN operator = 'contains' THEN q = '' OR coalesce(regexp_matches(v, '(?i)' || q), false)
            ELSE true END AS keep
FROM m
