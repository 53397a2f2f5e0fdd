-- uses: stg_sales
WITH slots AS (
    SELECT channel, day_of_week, time_of_day, count(*) AS total_transactions, sum(net_revenue_ghs) AS net_revenue_ghs
    FROM stg_sales
    GROUP BY ALL
)
SELECT *, net_revenue_ghs::DOUBLE / sum(net_revenue_ghs) OVER (PARTITION BY channel) AS channel_share FROM slots
