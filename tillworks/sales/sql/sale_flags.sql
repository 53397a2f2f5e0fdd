-- uses: enrich_transactions
SELECT transaction_id, is_high_value, is_discounted FROM enrich_transactions
