-- uses: salesperson_performance
SELECT
    row_number() OVER (ORDER BY net_revenue DESC, salesperson_name) AS revenue_rank,
    salesperson_name, order_count, net_revenue, customer_count
FROM salesperson_performance
QUALIFY revenue_rank <= 10
