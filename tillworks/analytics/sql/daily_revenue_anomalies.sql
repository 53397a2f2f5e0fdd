-- uses: stg_sales
WITH spans AS (
    SELECT region, min(sale_date) AS first_day, max(max(sale_date)) OVER () AS last_day
    FROM stg_sales
    WHERE region IS NOT NULL
    GROUP BY region
), calendar AS (
    SELECT region, first_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sale_date
    FROM spans
), days AS (
    SELECT region, first_day, sale_date, coalesce(sum(net_revenue_ghs), 0) AS net_revenue_ghs
    FROM calendar
    LEFT JOIN stg_sales USING (region, sale_date)
    GROUP BY ALL
), compared AS (
    SELECT *, 0.25 * sum(net_revenue_ghs) OVER (
        PARTITION BY region, isodow(sale_date) ORDER BY sale_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS baseline_ghs
    FROM days
)
SELECT * EXCLUDE first_day, if(net_revenue_ghs > baseline_ghs, 'spike', 'drop') AS direction
FROM compared
WHERE sale_date >= first_day + 28 AND baseline_ghs > 0
    AND (net_revenue_ghs > 2 * baseline_ghs OR 2 * net_revenue_ghs < baseline_ghs)
