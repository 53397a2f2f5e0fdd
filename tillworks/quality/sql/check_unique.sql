WITH keys(table_name, copies) AS (
    SELECT 'raw_transactions', count(transaction_id) FROM raw_transactions GROUP BY transaction_id
    UNION ALL
    SELECT 'transaction_batches', count(transaction_id) FROM transaction_batches GROUP BY batch_date, transaction_id
    UNION ALL
    SELECT 'sale_events', count(event_id) FROM sale_events GROUP BY event_id
    UNION ALL
    SELECT 'customers', count(email) FROM customers GROUP BY email
    UNION ALL
    SELECT 'order_items', count(product_id) FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id, product_id
    UNION ALL
    SELECT unnest(['raw_transactions', 'transaction_batches', 'sale_events', 'customers', 'order_items']), 0
)
SELECT table_name, count(*) FILTER (copies > 1) AS violations, sum(greatest(copies - 1, 0))::BIGINT AS surplus_rows
FROM keys
GROUP BY table_name
