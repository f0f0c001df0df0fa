-- uses: brl_number_parse
WITH parsed AS (
    SELECT t.tariff_id, t.pos,
           CASE WHEN regexp_replace(t.label, '{TRIM}', '', 'g') = '' THEN 'Faixa sem nome'
                ELSE regexp_replace(t.label, '{TRIM}', '', 'g') END AS label,
           s.value AS start, e.value AS "end", CAST(coalesce(m.value, 0) AS DECIMAL(38,6)) AS fee
    FROM tariff_tiers t
    LEFT JOIN brl_number_parse s ON s.text = t.start_text
    LEFT JOIN brl_number_parse e ON e.text = t.end_text
    LEFT JOIN brl_number_parse m ON m.text = t.monthly_text
), checked AS (
    SELECT *, CASE WHEN start IS NULL THEN 'missing_start'
                   WHEN "end" IS NOT NULL AND "end" < start THEN 'end_below_start' END AS reason
    FROM parsed
)
SELECT tariff_id, pos, label, start, "end", fee, reason IS NULL AS valid, reason,
       CAST(CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY tariff_id, reason IS NULL ORDER BY start, pos) END AS INTEGER) AS rank
FROM checked
