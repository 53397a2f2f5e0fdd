WITH inputs AS (
    SELECT table_name, list(column_name) AS present
    FROM information_schema.columns
    WHERE table_name IN ('raw_transactions', 'transaction_batches', 'sale_events')
    GROUP BY table_name
), required AS (
    SELECT *, unnest([
        'transaction_id', 'sale_timestamp', 'customer_id', 'product_id', 'category', 'region', 'channel',
        'payment_method', 'unit_price_ghs', 'quantity', 'discount_pct']) AS column_name
    FROM inputs
)
SELECT table_name, column_name, (NOT list_contains(present, column_name))::BIGINT AS violations FROM required
