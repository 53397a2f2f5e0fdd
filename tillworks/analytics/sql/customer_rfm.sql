-- uses: stg_sales
WITH activity AS (
    SELECT
        customer_id, max(max(sale_date)) OVER () - max(sale_date) AS recency_days,
        count(*) AS frequency, sum(net_revenue_ghs) AS monetary_ghs
    FROM stg_sales
    WHERE sale_date IS NOT NULL AND customer_id <> 'CUST0000001'
    GROUP BY customer_id
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary_ghs) - 1) // count(*) OVER () AS m_score
FROM activity
