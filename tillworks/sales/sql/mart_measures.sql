-- uses: stg_sales
-- Every mart measure for every grouping that is reported. Means and shares divide whole cents.
WITH totals AS (
    SELECT
        CASE
            WHEN grouping(revenue_tier) = 0 THEN 'tier'
            WHEN grouping(category) = 0 THEN 'category'
            WHEN grouping(region) = 0 THEN 'region'
            WHEN grouping(channel) = 0 THEN 'channel'
            WHEN grouping(payment_method) = 0 THEN 'payment'
            ELSE 'month'
        END AS grain,
        category, region, channel, payment_method, sale_year, sale_month, quarter_label,
        revenue_tier, is_discounted,
        count(*) AS total_transactions,
        count(DISTINCT customer_id) AS unique_customers,
        count(DISTINCT product_id) AS unique_products,
        sum(quantity)::BIGINT AS total_units_sold,
        sum(gross_revenue_ghs) AS total_gross_revenue_ghs,
        sum(discount_amount_ghs) AS total_discounts_ghs,
        sum(net_revenue_ghs) AS total_net_revenue_ghs,
        sum(gross_profit_ghs) AS total_gross_profit_ghs,
        (sum(net_revenue_ghs) * 100)::HUGEINT AS net,
        (sum(profit_margin_pct) * 100)::HUGEINT AS margins,
        (sum(unit_price_ghs) * 100)::HUGEINT AS prices,
        count(*) FILTER (is_high_value) AS high_value_transactions,
        count(*) FILTER (is_discounted) AS discounted_transactions,
        count(*) FILTER (is_weekend) AS weekend_transactions,
        count(*) FILTER (channel = 'Mobile App') AS mobile_transactions,
        count(*) FILTER (payment_method = 'Momo') AS momo_payments,
        count(*) FILTER (payment_method = 'Cash') AS cash_payments,
        count(*) FILTER (payment_method = 'Card') AS card_payments
    FROM stg_sales
    GROUP BY GROUPING SETS (
        (category), (region), (channel), (payment_method), (sale_year, sale_month, quarter_label),
        (category, revenue_tier, is_discounted))
), sized AS (
    SELECT *, total_transactions AS n, sum(net) OVER (PARTITION BY grain) AS all_net FROM totals
)
SELECT *,
    ((2 * margins + sign(margins) * n) // (2 * n))::BIGINT * 0.01 AS avg_profit_margin_pct,
    ((2 * net + n) // (2 * n))::BIGINT * 0.01 AS avg_transaction_value_ghs,
    ((2 * prices + sign(prices) * n) // (2 * n))::BIGINT * 0.01 AS avg_unit_price_ghs,
    ((20000 * net + all_net) // (2 * all_net))::BIGINT * 0.01 AS revenue_share_pct
FROM sized
