-- uses: stg_sales
WITH findings(check_name, column_name, violations) AS (
    SELECT 'unique', 'transaction_id', count(*)
    FROM (SELECT transaction_id FROM stg_sales GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'not_null', 'transaction_id', count(*) FROM stg_sales WHERE transaction_id IS NULL
    UNION ALL SELECT 'not_null', 'net_revenue_ghs', count(*) FROM stg_sales WHERE net_revenue_ghs IS NULL
    UNION ALL SELECT 'not_null', 'category', count(*) FROM stg_sales WHERE category IS NULL
)
SELECT *, violations = 0 AS passed FROM findings
