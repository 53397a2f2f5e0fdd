-- uses: enrich_transactions
WITH of_sales AS (
    SELECT
        count(*) FILTER ((unit_price_ghs > 0) IS NOT TRUE) AS price_positive,
        count(*) FILTER ((quantity > 0) IS NOT TRUE) AS quantity_positive,
        count(*) FILTER ((discount_pct BETWEEN 0 AND 1) IS NOT TRUE) AS discount_in_range,
        count(*) FILTER ((net_revenue_ghs > 0) IS NOT TRUE) AS net_positive,
        count(*) FILTER ((profit_margin_pct BETWEEN 0 AND 100) IS NOT TRUE) AS margin_in_range,
        count(*) FILTER (discount_pct > 0 AND (net_revenue_ghs < gross_revenue_ghs) IS NOT TRUE) AS net_below_gross
    FROM enrich_transactions
), of_events AS (
    SELECT
        count(is_high_value) - count(*) FILTER (isfinite(net_revenue) AND is_high_value = (net_revenue >= 500))
            AS high_value_flag,
        count(is_discounted) - count(*) FILTER (isfinite(discount_pct) AND is_discounted = (discount_pct > 0))
            AS discounted_flag
    FROM sale_events
)
UNPIVOT (FROM of_sales POSITIONAL JOIN of_events) ON COLUMNS(*) INTO NAME rule_name VALUE violations
