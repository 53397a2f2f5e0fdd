-- uses: monthly_order_revenue, salesperson_performance, regional_order_revenue, payment_method_mix, top_products
WITH exports(report_name, row_count, order_count, net_revenue) AS (
    SELECT 'monthly_revenue', count(*), sum(order_count), sum(net_revenue) FROM monthly_order_revenue
    UNION ALL
    SELECT 'salesperson_performance', count(*), sum(order_count), sum(net_revenue) FROM salesperson_performance
    UNION ALL
    SELECT 'regional_revenue', count(*), sum(order_count), sum(net_revenue) FROM regional_order_revenue
    UNION ALL
    SELECT 'payment_methods', count(*), sum(order_count), sum(net_revenue) FROM payment_method_mix
    UNION ALL
    SELECT 'top_products', count(*), NULL, sum(net_revenue) FROM top_products
    UNION ALL
    SELECT 'returns_analysis', count(*), count(*), sum(total_net) FROM fact_orders WHERE order_status = 'Returned'
)
SELECT
    report_name, row_count,
    if(report_name = 'top_products', NULL, coalesce(order_count, 0))::BIGINT AS order_count,
    coalesce(net_revenue, 0) AS net_revenue
FROM exports
