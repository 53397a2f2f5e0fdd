-- uses: enrich_transactions
SELECT * FROM enrich_transactions WHERE transaction_id IS NOT NULL AND net_revenue_ghs > 0
