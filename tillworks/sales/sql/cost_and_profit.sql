-- uses: enrich_transactions
SELECT transaction_id, net_revenue_ghs, cost_ghs, gross_profit_ghs FROM enrich_transactions
