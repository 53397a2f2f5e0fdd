-- uses: mart_measures
SELECT
    region, total_transactions, unique_customers, total_units_sold,
    total_net_revenue_ghs, total_gross_profit_ghs, avg_profit_margin_pct, avg_transaction_value_ghs,
    total_discounts_ghs, high_value_transactions, mobile_transactions, revenue_share_pct
FROM mart_measures
WHERE grain = 'region'
