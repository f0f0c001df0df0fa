-- uses: reprice_facts, tier_positions
SELECT r.*, coalesce(p.tier_pos, 1000002) AS tier_pos,
       regexp_replace(r.brand, '{TRIM}', '', 'g') || ' — ' || regexp_replace(r.model, '{TRIM}', '', 'g') AS brand_model
FROM reprice_facts r
LEFT JOIN (SELECT tier, min(tier_pos) AS tier_pos FROM tier_positions GROUP BY tier) p ON p.tier = r.tier
WHERE r.fund IN ('FAP', 'DPA')
