SELECT plate AS plate_text, coalesce(upper(regexp_replace(plate, '{TRIM}', '', 'g')), 'NAN') AS normalized
FROM (SELECT DISTINCT plate FROM ledger_entries)
