-- uses: orders_by_status
WITH sold AS (
    SELECT
        product_id, max(order_date)::DATE AS last_sold_date,
        sum(quantity) FILTER (order_date::DATE > (SELECT max(order_date)::DATE - 90 FROM orders_by_status)) AS units
    FROM order_items
    JOIN orders_by_status USING (order_id)
    GROUP BY product_id
)
SELECT
    product_id, stock_qty, coalesce(units, 0)::BIGINT AS units_90d, last_sold_date,
    if(units > 0 AND stock_qty IS NOT NULL, 90 * greatest(stock_qty, 0)::DOUBLE / units, NULL) AS days_of_cover
FROM products
LEFT JOIN sold USING (product_id)
