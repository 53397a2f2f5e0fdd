-- uses: enriched_loads
SELECT transaction_id, batch_date, processed_at FROM enriched_loads WHERE batch_date IS NOT NULL
