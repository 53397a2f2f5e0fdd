-- uses: fact_orders
SELECT 'fact_orders_20250101_030000' AS snapshot_name, count(*) AS row_count, coalesce(sum(COLUMNS('^total_')), 0)
FROM fact_orders
UNION ALL
SELECT
    'fact_items_20250101_030000', count(*),
    coalesce(sum(net_revenue), 0), coalesce(sum(gross_profit), 0), coalesce(sum(discount_amount), 0)
FROM fact_items
