-- uses: enriched_loads
-- The distinct rows of each load, with the first reason, if any, why the fact table cannot take them.
SELECT *, CASE
    WHEN transaction_id IS NULL THEN 'null_key'
    WHEN count(*) OVER (PARTITION BY batch_date, transaction_id) > 1 THEN 'repeated_key'
    WHEN greatest(length(transaction_id), length(channel), length(payment_method)) > 20
        OR length(customer_id) > 12 OR length(product_id) > 10 OR length(category) > 30
        OR greatest(length(product_name), length(region)) > 50
        OR greatest(length(salesperson_id), length(store_id)) > 8 THEN 'text_too_long'
    WHEN quantity NOT BETWEEN -32768 AND 32767
        OR abs(round(unit_price_ghs, 2)) >= 1e10 OR abs(round(discount_pct, 2)) >= 1e3
        OR abs(profit_margin_pct) >= 1e4
        OR greatest(abs(gross_revenue_ghs), abs(discount_amount_ghs), abs(net_revenue_ghs), abs(cost_ghs),
                    abs(gross_profit_ghs)) >= 1e12 THEN 'number_out_of_range'
    END AS reason
FROM (SELECT *, count(*) AS copies FROM enriched_loads GROUP BY ALL)
