-- uses: orders_by_status
WITH coverage AS (
    UNPIVOT (
        SELECT
            total_net,
            order_date IS NOT NULL AS monthly_revenue, salesperson_name IS NOT NULL AS salesperson_performance,
            delivery_region IS NOT NULL AS regional_revenue, payment_method IS NOT NULL AS payment_methods
        FROM orders_by_status
    ) ON COLUMNS(* EXCLUDE total_net) INTO NAME report_name VALUE covered
)
SELECT
    report_name, count(*) FILTER (covered) AS reported_orders, count(*) FILTER (NOT covered) AS missing_orders,
    coalesce(sum(total_net) FILTER (covered), 0) AS reported_net,
    coalesce(sum(total_net) FILTER (NOT covered), 0) AS missing_net
FROM unnest(['monthly_revenue', 'salesperson_performance', 'regional_revenue', 'payment_methods']) AS r(report_name)
LEFT JOIN coverage USING (report_name)
GROUP BY report_name
