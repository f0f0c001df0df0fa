-- uses: filter_checks
SELECT filter_set, filter_id, month, plate FROM filter_checks WHERE operator = 'contains' AND keep
