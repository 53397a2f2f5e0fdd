WITH priced AS (
    SELECT transaction_id, upper(trim(product_id, ' ')) AS product_id, unit_price_ghs
    FROM raw_transactions
    WHERE isfinite(unit_price_ghs) AND unit_price_ghs > 0
), medians AS (
    SELECT product_id, list_sort(list(unit_price_ghs))[(count(*) + 1) // 2] AS median_price_ghs
    FROM priced
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT *, if(unit_price_ghs > median_price_ghs, 'high', 'low') AS direction
FROM priced
JOIN medians USING (product_id)
WHERE unit_price_ghs > 5 * median_price_ghs OR 5 * unit_price_ghs < median_price_ghs
