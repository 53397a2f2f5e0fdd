-- uses: loadable_rows
WITH facts AS (
    SELECT 'before' AS state, category, region, channel, sale_date, net_revenue_ghs AS net
    FROM loadable_rows
    WHERE batch_date IS NULL
    UNION ALL
    SELECT
        'after', first(COLUMNS(['category', 'region', 'channel']) ORDER BY batch_date NULLS FIRST),
        first(sale_date ORDER BY batch_date NULLS FIRST), last(net_revenue_ghs ORDER BY batch_date NULLS FIRST)
    FROM loadable_rows
    GROUP BY transaction_id
), readings AS (
    SELECT stage_name, relation_name, if(relation_name LIKE 'mart%', marts, views) AS state
    FROM (VALUES ('published', 'before', 'before'), ('loaded', 'after', 'before'), ('refreshed', 'after', 'after'))
        AS stages(stage_name, views, marts),
        unnest(['fact_sales', 'stg_sales', 'mart_sales_by_category', 'mart_sales_by_region', 'mart_sales_by_channel',
            'mart_monthly_revenue']) AS relations(relation_name)
)
SELECT
    stage_name, relation_name,
    if(relation_name LIKE 'mart%', count(DISTINCT [CASE relation_name
        WHEN 'mart_sales_by_category' THEN lower(trim(category, ' '))
        WHEN 'mart_sales_by_region' THEN lower(trim(region, ' '))
        WHEN 'mart_sales_by_channel' THEN lower(trim(channel, ' '))
        ELSE strftime(sale_date, '%Y-%m')
    END]) FILTER (facts.state IS NOT NULL), count(facts.state)) AS row_count,
    count(facts.state) AS total_transactions,
    coalesce(sum(net), 0) AS total_net_revenue_ghs
FROM readings
LEFT JOIN facts ON facts.state = readings.state AND (relation_name = 'fact_sales' OR net > 0)
GROUP BY stage_name, relation_name
