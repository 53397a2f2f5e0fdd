-- uses: fact_orders
SELECT
    count(*) FILTER (order_status = 'Returned') AS returned_orders,
    (2000 * returned_orders + count(*)) // nullif(2 * count(*), 0) * 0.1 AS return_rate_pct,
    coalesce(sum(total_net) FILTER (order_status = 'Returned'), 0) AS revenue_lost
FROM fact_orders
