-- uses: stg_sales
SELECT store_id, product_id, count(*) AS approx_transactions
FROM stg_sales
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id
QUALIFY count(*) >= 0.0002 * sum(count(*)) OVER ()::BIGINT
