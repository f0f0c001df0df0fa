-- uses: registry_reconciliation, ledger_facts, registry_lookup
WITH pairs AS (
    SELECT b.plate, r.plate AS candidate, b.n_months
    FROM registry_reconciliation b JOIN registry_lookup r ON levenshtein(b.plate, r.plate) = 1
    WHERE b.side = 'ledger_only'
)
SELECT plate, candidate, n_months, (SELECT sum(current_payment) FROM ledger_facts f WHERE f.plate = pairs.plate) AS total_payment,
       count(*) OVER (PARTITION BY plate) AS n_candidates
FROM pairs
