-- uses: mart_measures
SELECT payment_method, total_transactions, total_net_revenue_ghs, revenue_share_pct
FROM mart_measures
WHERE grain = 'payment'
