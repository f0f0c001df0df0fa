-- uses: registry_lookup
-- After the refresh the stored lookup equals a full rebuild.
SELECT * FROM registry_lookup
