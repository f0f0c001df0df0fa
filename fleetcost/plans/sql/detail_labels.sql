-- uses: detail_table
SELECT month, plate, 'R$ ' || CAST(CAST(round_even(equip_value, 2) AS DECIMAL(38,2)) AS VARCHAR) AS value_label,
       'R$ ' || CAST(CAST(round_even(current_payment, 2) AS DECIMAL(38,2)) AS VARCHAR) AS payment_label,
       'R$ ' || CAST(CAST(round_even(fee, 2) AS DECIMAL(38,2)) AS VARCHAR) AS fee_label,
       'R$ ' || CAST(CAST(round_even(difference, 2) AS DECIMAL(38,2)) AS VARCHAR) AS difference_label
FROM detail_table
