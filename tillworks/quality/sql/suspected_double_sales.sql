-- uses: normalize_ids
SELECT transaction_id, min(transaction_id) OVER same AS original_transaction_id, count(*) OVER same AS group_size
FROM raw_transactions
JOIN normalize_ids AS ids USING (transaction_id)
WHERE sale_timestamp IS NOT NULL AND quantity IS NOT NULL AND isfinite(unit_price_ghs)
    AND ids.store_id IS NOT NULL AND ids.customer_id IS NOT NULL AND ids.product_id IS NOT NULL
WINDOW same AS (PARTITION BY sale_timestamp, ids.store_id, ids.customer_id, ids.product_id, quantity, unit_price_ghs)
QUALIFY transaction_id <> original_transaction_id
