-- uses: sale_versions
SELECT
    transaction_id, sale_timestamp, sale_year, sale_month, quantity,
    COLUMNS(['net_revenue_ghs', 'gross_profit_ghs'])::DECIMAL(14, 2), processed_at
FROM sale_versions
WHERE from_last = 1
