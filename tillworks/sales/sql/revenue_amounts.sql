-- uses: enrich_transactions
SELECT transaction_id, gross_revenue_ghs, discount_amount_ghs, net_revenue_ghs FROM enrich_transactions
