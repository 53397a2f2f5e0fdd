-- uses: fact_items, dated_orders
SELECT
    order_id, customer_id, order_date,
    year(order_date) AS order_year, month(order_date) AS order_month, monthname(order_date) AS order_month_name,
    order_status, payment_method, delivery_region, full_name AS salesperson_name,
    coalesce(sum(net_revenue), 0) AS total_net,
    coalesce(sum(gross_profit), 0) AS total_profit,
    coalesce(sum(discount_amount), 0) AS total_discount
FROM dated_orders
LEFT JOIN salespersons USING (salesperson_id)
LEFT JOIN fact_items USING (order_id)
GROUP BY ALL
