-- uses: valid_sales_filter, normalize_ids, normalize_labels
SELECT
    transaction_id, sale_timestamp AS transaction_timestamp, sale_date,
    COLUMNS('^sale_(month|quarter|year|hour)$')::SMALLINT, day_of_week, is_weekend,
    ids.customer_id, ids.product_id, labels.* EXCLUDE transaction_id, ids.salesperson_id, ids.store_id,
    unit_price_ghs::DECIMAL(12, 2) AS unit_price_ghs, quantity::SMALLINT AS quantity,
    discount_pct::DECIMAL(5, 2) AS discount_pct,
    COLUMNS('(revenue|amount|cost|profit)_ghs$')::DECIMAL(14, 2),
    profit_margin_pct::DECIMAL(6, 2) AS profit_margin_pct,
    is_high_value, is_discounted, revenue_tier, processed_at,
    'Q' || coalesce((sale_month + 2) // 3, 4) AS quarter_label,
    CASE
        WHEN sale_hour IS NULL OR sale_hour < 6 OR sale_hour >= 21 THEN 'Night (21+)'
        WHEN sale_hour < 12 THEN 'Morning (6-12)'
        WHEN sale_hour < 17 THEN 'Afternoon (12-17)'
        ELSE 'Evening (17-21)'
    END AS time_of_day
FROM valid_sales_filter
JOIN normalize_ids AS ids USING (transaction_id)
JOIN normalize_labels AS labels USING (transaction_id)
