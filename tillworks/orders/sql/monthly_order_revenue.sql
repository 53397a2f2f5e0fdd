-- uses: completed_order_measures
SELECT
    order_year, order_month, order_month_name, order_count, net_revenue, gross_profit, avg_order_value,
    margin AS margin_pct
FROM completed_order_measures
WHERE order_year IS NOT NULL
