-- Registry workbooks in the file listing, by the five file patterns.
SELECT file_id, path FROM source_files
WHERE regexp_matches(path, '^/dados/frota/COOPFROTA_Base_Veiculos_Unificada\.xlsx$')
   OR regexp_matches(path, '^/dados/frota/[^/]*Base_Veiculos_Unificada[^/]*\.xlsx$')
   OR regexp_matches(path, '^/dados/frota/backup_unused[^/]*/COOPFROTA_Base_Veiculos_Unificada\.xlsx$')
   OR regexp_matches(path, '^/dados/frota/backup_unused[^/]*/([^/]*/)*[^/]*RELATÓRIO DE VEÍCULOS ATIVOS[^/]*\.xlsx$')
   OR regexp_matches(path, '^/dados/frota/([^/]*/)*[^/]*RELATÓRIO DE VEÍCULOS ATIVOS[^/]*\.xlsx$')
