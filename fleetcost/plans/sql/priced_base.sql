-- uses: ledger_facts, tier_assignment
-- All facts under the standing tariff, with billing year, before the default filters.
SELECT f.*, nullif(regexp_extract(f.month, '/([0-9]{4})$', 1), '') AS year, a.tier, a.fee,
       a.fee - f.current_payment AS difference
FROM ledger_facts f
JOIN tier_assignment a ON a.tariff_id = 'padrao' AND a.month = f.month AND a.plate = f.plate
