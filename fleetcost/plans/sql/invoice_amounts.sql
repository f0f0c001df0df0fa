SELECT month_label,
       CASE WHEN coalesce(tractors, 0) > 0
            THEN CAST(coalesce(shared_total, 0) + coalesce(participation, 0) AS DOUBLE) / tractors
            ELSE 0.0 END AS invoice_amount
FROM invoice_inputs
