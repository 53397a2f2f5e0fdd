-- uses: enriched_loads
SELECT
    strftime(batch_date, 'sales_%Y%m%d_030000.csv') AS snapshot_name,
    nullif(transaction_id, '') AS transaction_id, sale_timestamp,
    nullif(product_name, '') AS product_name, nullif(category, '') AS category,
    net_revenue_ghs, gross_profit_ghs
FROM enriched_loads
WHERE batch_date IS NOT NULL
