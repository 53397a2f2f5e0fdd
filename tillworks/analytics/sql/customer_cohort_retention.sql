-- uses: sales_by_month
WITH sales AS (
    SELECT *, min(sale_month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales_by_month
    WHERE sale_date IS NOT NULL AND customer_id <> 'CUST0000001'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT
    cohort_month, date_diff('month', cohort_month, sale_month_start) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
    sum(net_revenue_ghs) AS net_revenue_ghs
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
