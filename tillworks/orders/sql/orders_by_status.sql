-- uses: fact_orders
SELECT * FROM fact_orders WHERE order_status = 'Completed'
