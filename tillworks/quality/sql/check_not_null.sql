-- uses: enriched_loads
WITH counts AS (
    SELECT
        table_name, count(processed_at) AS checked_rows,
        count(processed_at) - count(COLUMNS(['transaction_id', 'net_revenue_ghs', 'category', 'revenue_tier']))
    FROM (VALUES ('raw_transactions', true), ('transaction_batches', false)) AS inputs(table_name, is_extract)
    LEFT JOIN enriched_loads ON (batch_date IS NULL) = is_extract
    GROUP BY table_name
)
SELECT table_name, column_name, checked_rows, violations
FROM counts UNPIVOT (violations FOR column_name IN (transaction_id, net_revenue_ghs, category, revenue_tier))
