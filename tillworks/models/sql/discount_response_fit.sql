-- uses: normalize_labels
SELECT
    labels.category, count(*) AS total_transactions,
    if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL) AS intercept,
    if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope,
    if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT quantity) > 1, regr_r2(quantity, discount_pct), NULL)
        AS r_squared
FROM raw_transactions
JOIN normalize_labels AS labels USING (transaction_id)
WHERE quantity > 0 AND discount_pct >= 0 AND discount_pct < 1
GROUP BY labels.category
