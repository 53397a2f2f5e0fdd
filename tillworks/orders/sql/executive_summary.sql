-- uses: completed_order_measures, returns_summary
WITH all_orders AS (
    SELECT
        min(order_date)::DATE AS first_order_date, max(order_date)::DATE AS last_order_date,
        count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers
    FROM fact_orders
)
SELECT
    first_order_date, last_order_date, total_orders, order_count AS completed_orders, unique_customers,
    net_revenue, gross_profit, margin_pct, avg_order_value, total_discounts, returned_orders, return_rate_pct
FROM all_orders
POSITIONAL JOIN (SELECT * FROM completed_order_measures WHERE is_overall)
POSITIONAL JOIN returns_summary
