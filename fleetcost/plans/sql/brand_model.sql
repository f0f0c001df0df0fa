-- uses: ledger_facts
SELECT brand, model,
       regexp_replace(brand, '{TRIM}', '', 'g') || ' — ' || regexp_replace(model, '{TRIM}', '', 'g') AS brand_model
FROM (SELECT DISTINCT brand, model FROM ledger_facts)
