-- uses: basket_members
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_members
), pairs AS (
    SELECT
        a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM counted AS a
    JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *,
    pair_orders / orders_a AS confidence_a_to_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM basket_members) / (orders_a * orders_b) AS lift
FROM pairs
