-- uses: stg_sales
SELECT
    row_number() OVER (ORDER BY sum(net_revenue_ghs) DESC, salesperson_id) AS revenue_rank,
    salesperson_id, count(*) AS total_transactions, sum(net_revenue_ghs) AS total_net_revenue_ghs
FROM stg_sales
WHERE salesperson_id IS NOT NULL
GROUP BY salesperson_id
QUALIFY revenue_rank <= 10
