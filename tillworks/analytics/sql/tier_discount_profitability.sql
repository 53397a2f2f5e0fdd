-- uses: mart_measures
SELECT
    category, revenue_tier, is_discounted, total_transactions,
    total_discounts_ghs, total_net_revenue_ghs, total_gross_profit_ghs, avg_profit_margin_pct
FROM mart_measures
WHERE grain = 'tier'
