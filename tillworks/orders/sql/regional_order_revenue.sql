-- uses: completed_order_measures
SELECT delivery_region, order_count, net_revenue, gross_profit, customer_count, margin_pct
FROM completed_order_measures
WHERE delivery_region IS NOT NULL
