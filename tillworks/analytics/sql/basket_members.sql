SELECT DISTINCT order_id, product_id
FROM order_items
JOIN sales_orders USING (order_id)
WHERE order_status = 'Completed' AND product_id IS NOT NULL
