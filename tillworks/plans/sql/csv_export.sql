-- uses: salesperson_performance
SELECT
    nullif(salesperson_name, '') AS salesperson_name, order_count AS Orders, net_revenue AS Net_Revenue,
    gross_profit AS Gross_Profit, avg_order_value AS Avg_Order_Val, customer_count AS Customers
FROM salesperson_performance
