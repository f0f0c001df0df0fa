-- uses: reprice_facts
-- Tries every boundary over all rows.
WITH r AS (SELECT equip_value AS v, current_payment AS p FROM reprice_facts WHERE equip_value > 0),
byv AS (SELECT v, count(*) AS n, sum(p) AS s FROM r GROUP BY v),
c AS (
    SELECT v, sum(n) OVER w AS n1, sum(s) OVER w AS s1, (SELECT sum(n) FROM byv) AS n, (SELECT sum(s) FROM byv) AS s
    FROM byv WINDOW w AS (ORDER BY v)
), best AS (
    SELECT * FROM c WHERE n1 < n
    ORDER BY round(CAST(s1 AS DOUBLE) ^ 2 / n1 + CAST(s - s1 AS DOUBLE) ^ 2 / (n - n1), 4) DESC, v LIMIT 1
)
SELECT 1 AS tier_no, CAST(0 AS DECIMAL(38,6)) AS start, v AS "end", CAST(s1 AS DOUBLE) / n1 AS fee, CAST(n1 AS BIGINT) AS n_rows FROM best
UNION ALL SELECT 2, v, NULL, CAST(s - s1 AS DOUBLE) / (n - n1), CAST(n - n1 AS BIGINT) FROM best
UNION ALL SELECT 1, 0, NULL, CAST(s1 AS DOUBLE) / n1, CAST(n1 AS BIGINT) FROM c WHERE (SELECT count(*) FROM c) = 1
