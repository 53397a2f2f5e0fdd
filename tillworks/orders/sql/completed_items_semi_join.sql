-- uses: fact_items
SELECT * FROM fact_items WHERE order_id IN (SELECT order_id FROM sales_orders WHERE order_status = 'Completed')
