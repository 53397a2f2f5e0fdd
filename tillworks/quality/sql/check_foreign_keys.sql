WITH findings(table_name, column_name, violations, orphan_keys, unmatched) AS (
    SELECT 'sales_orders', 'customer_id', count(customer_id), count(DISTINCT customer_id), count(*)
    FROM sales_orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'sales_orders', 'salesperson_id', count(salesperson_id), count(DISTINCT salesperson_id), count(*)
    FROM sales_orders ANTI JOIN salespersons USING (salesperson_id)
    UNION ALL
    SELECT 'order_items', 'order_id', count(order_id), count(DISTINCT order_id), count(*)
    FROM order_items ANTI JOIN sales_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', count(product_id), count(DISTINCT product_id), count(*)
    FROM order_items ANTI JOIN products USING (product_id)
)
SELECT * EXCLUDE unmatched, unmatched - violations AS null_keys FROM findings
