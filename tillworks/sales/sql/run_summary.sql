-- uses: enrich_transactions
WITH totals AS (
    SELECT
        count(*) AS n,
        coalesce(sum(COLUMNS('(revenue|profit)_ghs$')::DECIMAL(18, 2)), 0),
        sum((profit_margin_pct * 100)::BIGINT) AS margins,
        count(*) FILTER (is_high_value) AS high_value_transactions,
        count(*) FILTER (is_discounted) AS discounted_transactions
    FROM enrich_transactions
)
SELECT
    n AS total_transactions, gross_revenue_ghs AS total_gross_revenue_ghs,
    net_revenue_ghs AS total_net_revenue_ghs, gross_profit_ghs AS total_gross_profit_ghs,
    ((margins + sign(margins) * 5 * n) // (10 * n))::BIGINT * 0.1 AS avg_profit_margin_pct,
    high_value_transactions, discounted_transactions
FROM totals
