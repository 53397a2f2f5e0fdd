-- uses: stg_sales
SELECT store_id, count(*) AS total_transactions, sum(net_revenue_ghs) AS total_net_revenue_ghs
FROM stg_sales
GROUP BY ALL
ORDER BY total_net_revenue_ghs DESC, store_id NULLS FIRST
