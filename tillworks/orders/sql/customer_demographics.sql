-- uses: orders_by_status
SELECT
    upper(trim(gender, ' ')) AS gender,
    if(age BETWEEN 18 AND 120, age // 10 * 10, NULL) AS age_band,
    count(DISTINCT account.customer_id) AS customer_count,
    count(DISTINCT purchase.customer_id) AS buyer_count,
    count(order_id) AS order_count,
    coalesce(sum(total_net), 0) AS net_revenue
FROM customers AS account
LEFT JOIN orders_by_status AS purchase ON purchase.customer_id = account.customer_id
GROUP BY 1, 2
