-- uses: basket_members
WITH RECURSIVE threshold AS (
    SELECT greatest(5, ceil(count(DISTINCT order_id) / 1000)) FROM basket_members
), held(order_id, ids) AS (
    SELECT order_id, [product_id] FROM basket_members
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM held
    JOIN basket_members USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (FROM threshold)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids) AS set_size, count(*) AS order_count
FROM held
WHERE len(ids) > 1
GROUP BY ids
