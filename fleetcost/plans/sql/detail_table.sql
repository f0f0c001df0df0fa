-- uses: reprice_facts
SELECT month, plate, equip_type, brand, model, equip_value, current_payment, tier, fee, difference FROM reprice_facts
