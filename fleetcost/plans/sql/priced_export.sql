-- uses: reprice_facts
SELECT month AS "MONTH", plate AS "LICENSE_PLATE", current_payment AS "CURRENT_PAYMENT",
       equip_value AS "EQUIPMENT_VALUE", equip_type AS "EQUIPMENT_TYPE", brand AS "EQUIPMENT_BRAND",
       model AS "EQUIPMENT_MODEL", manuf_year AS "MANUFACTURE_YEAR", model_year AS "MODEL_YEAR",
       entry_type AS "ENTRY_TYPE", fund AS "FUNDO",
       CASE WHEN model_year > 0 THEN model_year ELSE manuf_year END AS "FLEET_YEAR_BASE",
       age AS "FLEET_AGE", age_bucket AS "AGE_BUCKET", year AS "YEAR", tier AS "EQUIP_VAL_BUCKET",
       fee AS "SIMULATED_PAYMENT_BASE", tier AS "BRACKET_NAME", fee AS "SIMULATED_PAYMENT", difference AS "DIFFERENCE",
       regexp_replace(brand, '{TRIM}', '', 'g') || ' — ' || regexp_replace(model, '{TRIM}', '', 'g') AS "MARCA_MODELO"
FROM reprice_facts
