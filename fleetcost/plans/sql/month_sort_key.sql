-- Sortable (year, month_no) key of every month label of the ledger and invoice inputs.
WITH labels AS (
    SELECT DISTINCT month_label FROM (
        SELECT month_label FROM ledger_entries UNION ALL SELECT month_label FROM invoice_inputs
    ) WHERE month_label IS NOT NULL
), parts AS (
    SELECT month_label, string_split(month_label, '/') AS p FROM labels
), keyed AS (
    SELECT month_label,
           len(p) = 2 AND regexp_matches(p[2], '^{WS}*[+-]?[0-9]+{WS}*$')
               AND TRY_CAST(regexp_replace(p[2], '{TRIM}', '', 'g') AS BIGINT) IS NOT NULL AS ok,
           TRY_CAST(regexp_replace(p[2], '{TRIM}', '', 'g') AS BIGINT) AS y,
           coalesce(list_position(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
                                   'Setembro', 'Outubro', 'Novembro', 'Dezembro'],
                                  regexp_replace(p[1], '{TRIM}', '', 'g')), 0) AS m
    FROM parts
)
SELECT month_label, CAST(CASE WHEN ok THEN y ELSE 9999 END AS BIGINT) AS year,
       CAST(CASE WHEN ok THEN m ELSE 0 END AS INTEGER) AS month_no
FROM keyed
