SELECT
    delivery_region, count(*) AS returned_orders,
    row_number() OVER (ORDER BY count(*) DESC, delivery_region) AS return_rank
FROM sales_orders
WHERE order_status = 'Returned' AND delivery_region IS NOT NULL
GROUP BY delivery_region
