-- uses: product_performance
SELECT row_number() OVER (ORDER BY net_revenue DESC, product_id) AS revenue_rank, *
FROM product_performance
QUALIFY revenue_rank <= 10
