-- uses: fact_orders
SELECT * REPLACE (
    nullif(payment_method, '') AS payment_method,
    nullif(delivery_region, '') AS delivery_region,
    nullif(salesperson_name, '') AS salesperson_name)
FROM fact_orders
WHERE order_status = 'Returned'
