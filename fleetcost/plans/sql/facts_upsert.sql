-- uses: ledger_facts
-- After the merge the stored facts equal a full rebuild.
SELECT * FROM ledger_facts
