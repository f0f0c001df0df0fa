-- uses: priced_base, month_sort_key
WITH v AS (
    SELECT DISTINCT field, value FROM (
        SELECT 'year' AS field, year AS value FROM priced_base
        UNION ALL SELECT 'month', month FROM priced_base
        UNION ALL SELECT 'equip_type', equip_type FROM priced_base
        UNION ALL SELECT 'brand', brand FROM priced_base
        UNION ALL SELECT 'model', model FROM priced_base
        UNION ALL SELECT 'tier', tier FROM priced_base
        UNION ALL SELECT 'plate', plate FROM priced_base
        UNION ALL SELECT 'fund', fund FROM priced_base
        UNION ALL SELECT 'entry_type', entry_type FROM priced_base
    ) WHERE value IS NOT NULL
)
SELECT v.field, v.value,
       CAST(row_number() OVER (PARTITION BY v.field ORDER BY
            CASE WHEN v.field = 'month' THEN k.year WHEN v.field = 'year' THEN TRY_CAST(v.value AS BIGINT) END NULLS LAST,
            CASE WHEN v.field = 'month' THEN k.month_no END NULLS FIRST,
            v.value) AS INTEGER) AS pos
FROM v LEFT JOIN month_sort_key k ON v.field = 'month' AND k.month_label = v.value
