-- uses: ledger_clean
-- Each line's value, filled from the plate's largest value over the ledger.
SELECT row_seq, plate,
       CASE WHEN equip_value > 0 THEN equip_value
            WHEN max(equip_value) OVER (PARTITION BY plate) > 0 THEN max(equip_value) OVER (PARTITION BY plate)
            ELSE equip_value END AS equip_value
FROM ledger_clean
