-- uses: mart_measures
WITH marts(model_name, grain) AS (
    VALUES ('mart_sales_by_category', 'category'), ('mart_sales_by_region', 'region'),
        ('mart_sales_by_channel', 'channel'), ('mart_monthly_revenue', 'month')
)
SELECT
    'stg_sales' AS model_name, 'view' AS materialized_as, count(*) AS row_count, count(*) AS total_transactions,
    coalesce(sum(net_revenue_ghs), 0) AS total_net_revenue_ghs
FROM stg_sales
UNION ALL
SELECT
    model_name, 'table', count(total_transactions), coalesce(sum(total_transactions), 0)::BIGINT,
    coalesce(sum(total_net_revenue_ghs), 0)
FROM marts
LEFT JOIN mart_measures USING (grain)
GROUP BY model_name
