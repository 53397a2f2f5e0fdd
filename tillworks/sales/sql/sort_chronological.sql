-- uses: stg_sales
SELECT sale_year, sale_month, count(*) AS total_transactions, sum(net_revenue_ghs) AS total_net_revenue_ghs
FROM stg_sales
GROUP BY ALL
ORDER BY sale_year NULLS LAST, sale_month
