-- uses: stg_sales
WITH calendar AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM stg_sales
    WHERE store_id IS NOT NULL
    GROUP BY store_id
), days AS (
    SELECT store_id, sale_date, coalesce(sum(net_revenue_ghs), 0) AS net_revenue_ghs
    FROM calendar
    LEFT JOIN stg_sales USING (store_id, sale_date)
    GROUP BY ALL
)
SELECT *,
    sum(net_revenue_ghs) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 6 PRECEDING) AS net_7d_ghs,
    sum(net_revenue_ghs) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 27 PRECEDING) AS net_28d_ghs
FROM days
