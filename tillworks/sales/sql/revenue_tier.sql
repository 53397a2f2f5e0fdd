-- uses: enrich_transactions
SELECT transaction_id, net_revenue_ghs, revenue_tier FROM enrich_transactions
