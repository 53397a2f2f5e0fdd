-- uses: sales_by_month
WITH totals AS (
    SELECT
        store_id, sale_month_start, product_id,
        sum(quantity)::BIGINT AS units_sold, sum(net_revenue_ghs) AS net_revenue_ghs
    FROM sales_by_month
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    store_id, sale_month_start,
    row_number() OVER (PARTITION BY store_id, sale_month_start ORDER BY net_revenue_ghs DESC, product_id)
        AS revenue_rank,
    product_id, units_sold, net_revenue_ghs
FROM totals
QUALIFY revenue_rank <= 5
