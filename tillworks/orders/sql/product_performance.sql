-- uses: completed_items_semi_join
WITH totals AS (
    SELECT
        product_id, category, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(net_revenue) * 100, 0)::BIGINT AS net, coalesce(sum(gross_profit) * 100, 0)::BIGINT AS profit
    FROM completed_items_semi_join
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id, category, units_sold, net * 0.01 AS net_revenue, profit * 0.01 AS gross_profit,
    if(net > 0, (2000 * profit + sign(profit) * net) // (2 * net), 0) * 0.1 AS margin_pct
FROM totals
