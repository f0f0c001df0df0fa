-- uses: month_sort_key
WITH l AS (SELECT DISTINCT ON (row_seq) * FROM ledger_entries),
c AS (
    SELECT l.row_seq, l.file_id, list_filter([
        CASE WHEN l.amount IS NULL THEN 'amount_missing' END,
        CASE WHEN l.amount IS NOT NULL AND NOT coalesce(regexp_matches(regexp_replace(l.amount, '{TRIM}', '', 'g'), '{NUM}'), false) THEN 'amount_unparsed' END,
        CASE WHEN l.month_label IS NULL THEN 'month_missing' END,
        CASE WHEN l.month_label IS NOT NULL AND (k.year = 9999 OR k.month_no = 0) THEN 'month_unparsed' END,
        CASE WHEN l.plate IS NULL OR regexp_replace(l.plate, '{TRIM}', '', 'g') = '' THEN 'plate_missing' END,
        CASE WHEN upper(regexp_replace(l.plate, '{TRIM}', '', 'g')) = 'TOTAL' THEN 'plate_summary' END,
        CASE WHEN l.equip_value IS NOT NULL AND regexp_replace(l.equip_value, '{TRIM}', '', 'g') <> ''
              AND NOT coalesce(regexp_matches(regexp_replace(l.equip_value, '{TRIM}', '', 'g'), '{NUM}'), false) THEN 'value_unparsed' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM l LEFT JOIN month_sort_key k ON k.month_label = l.month_label
)
SELECT row_seq, file_id, list_sort(problems) AS problems FROM c WHERE len(problems) > 0
