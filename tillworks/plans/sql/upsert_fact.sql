-- uses: sale_versions
SELECT
    transaction_id, first.sale_timestamp, first.quantity,
    first.gross_revenue_ghs::DECIMAL(14, 2) AS gross_revenue_ghs,
    last.net_revenue_ghs::DECIMAL(14, 2) AS net_revenue_ghs,
    first.cost_ghs::DECIMAL(14, 2) AS cost_ghs,
    first.gross_profit_ghs::DECIMAL(14, 2) AS gross_profit_ghs,
    first.is_high_value, last.processed_at
FROM sale_versions AS first
JOIN sale_versions AS last USING (transaction_id)
WHERE first.from_first = 1 AND last.from_last = 1
