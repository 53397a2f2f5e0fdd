-- Every row of the extract (batch_date is null) and of the deliveries, with the derived fact columns.
WITH loads AS (
    SELECT *, NULL::DATE AS batch_date FROM raw_transactions
    UNION ALL BY NAME
    SELECT * FROM transaction_batches
), known AS (
    SELECT * REPLACE (
        if(isfinite(unit_price_ghs), unit_price_ghs, NULL) AS unit_price_ghs,
        if(isfinite(discount_pct), discount_pct, NULL) AS discount_pct,
        if(isfinite(cost_ratio), cost_ratio, NULL) AS cost_ratio)
    FROM loads
), gross AS (
    SELECT *, round_even(unit_price_ghs * quantity * 100, 0) / 100 AS gross_revenue_ghs FROM known
), discount AS (
    SELECT *, round_even(gross_revenue_ghs * discount_pct * 100, 0) / 100 AS discount_amount_ghs FROM gross
), net AS (
    SELECT *, round_even((gross_revenue_ghs - discount_amount_ghs) * 100, 0) / 100 AS net_revenue_ghs
    FROM discount
), cost AS (
    SELECT *, round_even(net_revenue_ghs * cost_ratio * 100, 0) / 100 AS cost_ghs FROM net
), profit AS (
    SELECT *, round_even((net_revenue_ghs - cost_ghs) * 100, 0) / 100 AS gross_profit_ghs FROM cost
)
SELECT
    transaction_id, sale_timestamp, sale_timestamp::DATE AS sale_date,
    month(sale_timestamp) AS sale_month, quarter(sale_timestamp) AS sale_quarter,
    year(sale_timestamp) AS sale_year, hour(sale_timestamp) AS sale_hour,
    dayname(sale_timestamp) AS day_of_week, (isodow(sale_timestamp) > 5) IS TRUE AS is_weekend,
    customer_id, product_id, product_name, category, region, channel, payment_method, salesperson_id, store_id,
    unit_price_ghs, quantity, discount_pct,
    gross_revenue_ghs, discount_amount_ghs, net_revenue_ghs, cost_ghs, gross_profit_ghs,
    coalesce(round_even(gross_profit_ghs / nullif(net_revenue_ghs, 0) * 100 * 100, 0) / 100, 0)
        AS profit_margin_pct,
    (net_revenue_ghs >= 500) IS TRUE AS is_high_value,
    (discount_pct > 0) IS TRUE AS is_discounted,
    CASE
        WHEN net_revenue_ghs > 2000 THEN 'Premium (2k+)'
        WHEN net_revenue_ghs > 500 THEN 'Large (500-2k)'
        WHEN net_revenue_ghs > 200 THEN 'Medium (200-500)'
        WHEN net_revenue_ghs > 50 THEN 'Small (50-200)'
        WHEN net_revenue_ghs > -1 THEN 'Micro (<50)'
    END AS revenue_tier,
    coalesce(batch_date, DATE '2025-01-01') + TIME '03:00:00' AS processed_at,
    cost_ratio, batch_date
FROM profit
