-- uses: sale_versions
SELECT
    transaction_id,
    first.net_revenue_ghs::DECIMAL(14, 2) AS first_net_ghs,
    last.net_revenue_ghs::DECIMAL(14, 2) AS current_net_ghs,
    first.gross_profit_ghs::DECIMAL(14, 2) AS stored_profit_ghs,
    last.gross_profit_ghs::DECIMAL(14, 2) AS correct_profit_ghs,
    first.is_high_value <> last.is_high_value AS flag_is_stale,
    first.revenue_tier IS DISTINCT FROM last.revenue_tier AS tier_is_stale
FROM sale_versions AS first
JOIN sale_versions AS last USING (transaction_id)
WHERE first.from_first = 1 AND last.from_last = 1 AND first.net_revenue_ghs IS DISTINCT FROM last.net_revenue_ghs
