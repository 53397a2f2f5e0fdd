-- uses: mart_measures
SELECT
    category, total_transactions, unique_customers, unique_products, total_units_sold,
    total_gross_revenue_ghs, total_discounts_ghs, total_net_revenue_ghs, total_gross_profit_ghs,
    avg_profit_margin_pct, avg_transaction_value_ghs, avg_unit_price_ghs,
    high_value_transactions, discounted_transactions, revenue_share_pct
FROM mart_measures
WHERE grain = 'category'
