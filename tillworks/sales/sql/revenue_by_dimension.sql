-- uses: enrich_transactions
WITH totals AS (
    SELECT dimension_name, label, coalesce(sum(net_revenue_ghs::DECIMAL(18, 2)), 0) AS net_revenue_ghs
    FROM enrich_transactions UNPIVOT (label FOR dimension_name IN (category, region, channel))
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY dimension_name ORDER BY net_revenue_ghs DESC, label) AS revenue_rank
FROM totals
