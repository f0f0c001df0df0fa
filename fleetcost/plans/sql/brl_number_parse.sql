-- Brazilian-style number texts of the tariffs and the ledger's values, parsed.
WITH texts AS (
    SELECT DISTINCT text FROM (
        SELECT start_text AS text FROM tariff_tiers
        UNION ALL SELECT end_text FROM tariff_tiers
        UNION ALL SELECT monthly_text FROM tariff_tiers
        UNION ALL SELECT equip_value FROM ledger_entries
    ) WHERE text IS NOT NULL
), stripped AS (
    SELECT text, replace(replace(nullif(regexp_replace(text, '{TRIM}', '', 'g'), ''), 'R$', ''), ' ', '') AS t
    FROM texts
), swapped AS (
    SELECT text,
           regexp_replace(CASE WHEN contains(t, ',') AND contains(t, '.') THEN replace(replace(t, '.', ''), ',', '.')
                               WHEN contains(t, ',') THEN replace(t, ',', '.')
                               ELSE t END, '{TRIM}', '', 'g') AS t
    FROM stripped
)
SELECT text, CASE WHEN regexp_matches(t, '{NUM}') THEN TRY_CAST(t AS DECIMAL(38,6)) END AS value
FROM swapped
