-- uses: mart_sales_by_category
WITH stages(stage_name, sales_in, sales_out, net_out_ghs) AS (
    SELECT
        'enrich', (SELECT count(*) FROM raw_transactions), count(*),
        coalesce(sum(net_revenue_ghs::DECIMAL(18, 2)), 0)
    FROM enrich_transactions
    UNION ALL
    SELECT 'staging', (SELECT count(*) FROM enrich_transactions), count(*), coalesce(sum(net_revenue_ghs), 0)
    FROM stg_sales
    UNION ALL
    SELECT
        'mart', (SELECT count(*) FROM stg_sales), coalesce(sum(total_transactions), 0)::BIGINT,
        coalesce(sum(total_net_revenue_ghs), 0)
    FROM mart_sales_by_category
)
SELECT *, sales_in = sales_out AS rows_preserved, net_out_ghs > 0 AS revenue_positive FROM stages
