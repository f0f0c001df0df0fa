SELECT equip_type AS equip_type_text,
       CASE WHEN t IS NULL OR t IN ('', 'NAN', 'NONE') THEN 'DESCONHECIDO'
            WHEN contains(t, 'CAV') THEN 'CAVALO'
            WHEN contains(t, 'CARRETA') OR contains(t, 'SEMI') THEN 'CARRETA'
            ELSE t END AS normalized
FROM (SELECT equip_type, upper(regexp_replace(equip_type, '{TRIM}', '', 'g')) AS t
      FROM (SELECT DISTINCT equip_type FROM ledger_entries))
