-- uses: sales_by_month
SELECT
    grouping(sale_month_start, category, region, channel) AS rollup_level,
    sale_month_start, category, region, channel,
    count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
    sum(net_revenue_ghs) AS total_net_revenue_ghs, sum(gross_profit_ghs) AS total_gross_profit_ghs,
    count(*) FILTER (is_high_value) AS high_value_transactions,
    count(*) FILTER (is_discounted) AS discounted_transactions
FROM sales_by_month
GROUP BY CUBE (sale_month_start, category, region, channel)
HAVING count(*) > 0
