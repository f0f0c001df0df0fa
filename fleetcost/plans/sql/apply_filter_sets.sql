-- uses: filter_checks
SELECT filter_set, month, plate FROM filter_checks GROUP BY filter_set, month, plate HAVING bool_and(keep)
