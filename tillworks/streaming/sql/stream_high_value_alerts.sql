SELECT
    nullif(COLUMNS(['event_id', 'transaction_id']), ''), event_timestamp,
    nullif(COLUMNS(['category', 'region', 'channel', 'payment_method']), ''),
    unit_price_ghs, quantity, discount_pct, gross_revenue, net_revenue, gross_profit, is_high_value, is_discounted
FROM sale_events
WHERE is_high_value
