-- uses: screened_loads
-- The rows of every load that keep to all limits, in storage types.
SELECT
    transaction_id, sale_timestamp, sale_date, COLUMNS('^sale_(month|quarter|year|hour)$')::SMALLINT,
    day_of_week, is_weekend, customer_id, product_id, product_name, category, region, channel, payment_method,
    salesperson_id, store_id, unit_price_ghs::DECIMAL(12, 2) AS unit_price_ghs, quantity::SMALLINT AS quantity,
    discount_pct::DECIMAL(5, 2) AS discount_pct, COLUMNS('(revenue|amount|cost|profit)_ghs$')::DECIMAL(14, 2),
    profit_margin_pct::DECIMAL(6, 2) AS profit_margin_pct, is_high_value, is_discounted, revenue_tier,
    processed_at, batch_date
FROM screened_loads
WHERE reason IS NULL
