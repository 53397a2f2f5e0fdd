-- uses: completed_order_measures
SELECT
    payment_method, order_count, net_revenue,
    ((2000 * net + sign(net) * abs(all_net)) // nullif(2 * all_net, 0))::BIGINT * 0.1 AS revenue_pct
FROM (SELECT *, sum(net) OVER () AS all_net FROM completed_order_measures WHERE payment_method IS NOT NULL)
