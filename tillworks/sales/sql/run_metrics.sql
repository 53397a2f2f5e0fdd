-- uses: enriched_loads
SELECT
    batch_date AS run_date, count(*) AS raw_rows,
    coalesce(sum(COLUMNS(['net_revenue_ghs', 'gross_profit_ghs'])::DECIMAL(18, 2)), 0)
FROM enriched_loads
WHERE batch_date IS NOT NULL
GROUP BY batch_date
