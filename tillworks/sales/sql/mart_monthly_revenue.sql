-- uses: mart_measures
SELECT
    sale_year, sale_month, quarter_label, monthname(make_date(sale_year, sale_month, 1)) AS month_name,
    total_transactions, unique_customers, total_units_sold,
    total_gross_revenue_ghs, total_discounts_ghs, total_net_revenue_ghs, total_gross_profit_ghs,
    avg_profit_margin_pct, avg_transaction_value_ghs,
    weekend_transactions, high_value_transactions, discounted_transactions, revenue_share_pct
FROM mart_measures
WHERE grain = 'month'
