-- uses: tariff_validation
-- Display position of each tier label of the standing tariff; fallback tiers come last.
SELECT label AS tier, min(rank) AS tier_pos FROM tariff_validation
WHERE tariff_id = 'padrao' AND valid GROUP BY label
UNION ALL SELECT 'Sem Valor Definido', 1000000
UNION ALL SELECT 'Fora da Faixa', 1000001
