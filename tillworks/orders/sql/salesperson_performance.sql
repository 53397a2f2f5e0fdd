-- uses: completed_order_measures
SELECT salesperson_name, order_count, net_revenue, gross_profit, avg_order_value, customer_count
FROM completed_order_measures
WHERE salesperson_name IS NOT NULL
