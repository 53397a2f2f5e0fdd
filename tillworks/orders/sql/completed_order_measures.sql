-- uses: orders_by_status
-- The report measures overall and per label; the labels of other groupings are null. Ratios divide whole cents.
WITH totals AS (
    SELECT
        order_year, order_month, order_month_name, salesperson_name, delivery_region, payment_method,
        grouping(order_year, salesperson_name, delivery_region, payment_method) = 15 AS is_overall,
        count(*) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        coalesce(sum(total_net), 0) AS net_revenue,
        coalesce(sum(total_profit), 0) AS gross_profit,
        coalesce(sum(total_discount), 0) AS total_discounts,
        (net_revenue * 100)::HUGEINT AS net,
        (gross_profit * 100)::HUGEINT AS profit
    FROM orders_by_status
    GROUP BY GROUPING SETS (
        (), (order_year, order_month, order_month_name), (salesperson_name), (delivery_region), (payment_method))
)
SELECT *,
    ((2 * net + sign(net) * order_count) // nullif(2 * order_count, 0))::BIGINT * 0.01 AS avg_order_value,
    ((2000 * profit + sign(profit) * abs(net)) // nullif(2 * net, 0))::BIGINT * 0.1 AS margin,
    if(net > 0, margin, 0) AS margin_pct
FROM totals
