-- uses: enrich_transactions
SELECT transaction_id, COLUMNS('^sale_'), day_of_week, is_weekend FROM enrich_transactions
