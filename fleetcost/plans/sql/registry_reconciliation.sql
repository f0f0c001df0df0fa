-- uses: ledger_facts, registry_lookup
WITH billed AS (SELECT plate, count(*) AS n FROM ledger_facts GROUP BY plate)
SELECT b.plate, 'ledger_only' AS side, b.n AS n_months FROM billed b
WHERE b.plate NOT IN (SELECT plate FROM registry_lookup)
UNION ALL
SELECT r.plate, 'registry_only', 0 FROM registry_lookup r
WHERE r.plate NOT IN (SELECT plate FROM billed)
