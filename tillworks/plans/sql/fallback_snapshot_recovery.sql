-- uses: enriched_loads
WITH delivered AS (
    SELECT * FROM enriched_loads WHERE day(batch_date) % 2 = 1
    UNION ALL BY NAME
    SELECT * EXCLUDE cost_ratio REPLACE (
        nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
        nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
        nullif(category, '') AS category, nullif(region, '') AS region, nullif(channel, '') AS channel,
        nullif(payment_method, '') AS payment_method, nullif(salesperson_id, '') AS salesperson_id,
        nullif(store_id, '') AS store_id)
    FROM enriched_loads WHERE day(batch_date) % 2 = 0
), uniquely_keyed AS (
    SELECT *, (day(batch_date) % 2 = 0, batch_date) AS turn
    FROM (SELECT DISTINCT * FROM delivered WHERE transaction_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY batch_date, transaction_id) = 1
)
SELECT
    transaction_id,
    first(sale_timestamp ORDER BY turn) AS sale_timestamp,
    first(product_name ORDER BY turn) AS product_name,
    first(category ORDER BY turn) AS category,
    first(quantity ORDER BY turn)::SMALLINT AS quantity,
    first(gross_revenue_ghs ORDER BY turn)::DECIMAL(14, 2) AS gross_revenue_ghs,
    last(net_revenue_ghs ORDER BY processed_at)::DECIMAL(14, 2) AS net_revenue_ghs,
    first(gross_profit_ghs ORDER BY turn)::DECIMAL(14, 2) AS gross_profit_ghs,
    first(is_high_value ORDER BY turn) AS is_high_value,
    max(processed_at) AS processed_at
FROM uniquely_keyed
WHERE (
    greatest(length(transaction_id), length(channel), length(payment_method)) > 20
    OR length(customer_id) > 12 OR length(product_id) > 10 OR length(category) > 30
    OR greatest(length(product_name), length(region)) > 50 OR greatest(length(salesperson_id), length(store_id)) > 8
    OR quantity NOT BETWEEN -32768 AND 32767 OR abs(round(unit_price_ghs, 2)) >= 1e10
    OR abs(round(discount_pct, 2)) >= 1e3 OR abs(profit_margin_pct) >= 1e4
    OR greatest(abs(gross_revenue_ghs), abs(discount_amount_ghs), abs(net_revenue_ghs), abs(cost_ghs),
                abs(gross_profit_ghs)) >= 1e12
) IS NOT TRUE
GROUP BY transaction_id
