-- uses: age_distribution, entry_type_top3
WITH top AS (
    SELECT age_bucket, list(entry_type ORDER BY rank) AS entry_types,
           list(CASE WHEN pct IS NOT NULL THEN printf('%.1f%%', pct) END ORDER BY rank) AS labels
    FROM entry_type_top3 GROUP BY age_bucket
)
SELECT CAST(row_number() OVER (ORDER BY list_position(['0 a 2 anos', '3 a 5 anos', '6 a 8 anos', '9 a 12 anos', '13+ anos', 'Não informado'],
                                                      age_bucket)) AS INTEGER) AS pos,
       age_bucket, coalesce(n_plates, 0) AS n_plates, coalesce(entry_types, []) AS entry_types, coalesce(labels, []) AS labels
FROM age_distribution FULL JOIN top USING (age_bucket)
