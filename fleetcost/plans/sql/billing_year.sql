SELECT month_label, nullif(regexp_extract(month_label, '/([0-9]{4})$', 1), '') AS year
FROM (SELECT DISTINCT month_label FROM ledger_entries WHERE month_label IS NOT NULL)
