WITH gross AS (
    SELECT *, if(isfinite(discount_pct), discount_pct, NULL) AS discount, CASE
        WHEN isfinite(gross_revenue) THEN gross_revenue
        WHEN isfinite(unit_price_ghs) THEN round_even(unit_price_ghs * quantity * 100, 0) / 100
        END AS gross
    FROM sale_events
), net AS (
    SELECT *, CASE
        WHEN isfinite(net_revenue) THEN net_revenue
        ELSE round_even((gross - round_even(gross * discount * 100, 0) / 100) * 100, 0) / 100
        END AS net
    FROM gross
)
SELECT
    event_id, gross AS gross_revenue, net AS net_revenue,
    CASE
        WHEN isfinite(gross_profit) THEN gross_profit
        ELSE round_even((net - round_even(net * 0.6 * 100, 0) / 100) * 100, 0) / 100
    END AS gross_profit,
    coalesce(is_high_value, net >= 500, false) AS is_high_value,
    coalesce(is_discounted, discount > 0, false) AS is_discounted
FROM net
