-- uses: enriched_loads
SELECT * EXCLUDE (cost_ratio, batch_date) FROM enriched_loads WHERE batch_date IS NULL
