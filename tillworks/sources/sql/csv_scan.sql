WITH split AS (
    SELECT file_name, line_text, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS quoted
    FROM extract_lines
    WHERE file_name GLOB 'sales_raw_*.csv'
), unquoted AS (
    SELECT file_name, list_transform(
        quoted, lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM split
    WHERE len(quoted) = 14 AND array_to_string(quoted, ',') = line_text
)
SELECT
    file_name, f[1] AS transaction_id, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS sale_timestamp,
    f[3] AS customer_id, f[4] AS product_id, f[5] AS product_name, f[6] AS category, f[7] AS region,
    f[8] AS channel, f[9] AS payment_method,
    if(isfinite(try_cast(f[10] AS DOUBLE)), try_cast(f[10] AS DOUBLE), NULL) AS unit_price_ghs,
    try_cast(f[11] AS INTEGER) AS quantity,
    if(isfinite(try_cast(f[12] AS DOUBLE)), try_cast(f[12] AS DOUBLE), NULL) AS discount_pct,
    f[13] AS salesperson_id, f[14] AS store_id
FROM unquoted
WHERE (f[2] IS NULL OR strftime(sale_timestamp, '%Y-%m-%d %H:%M:%S') = f[2])
    AND (f[10] IS NULL OR try_cast(f[10] AS DOUBLE) IS NOT NULL)
    AND (f[11] IS NULL OR (regexp_full_match(f[11], '\s*[+-]?\d+\s*') AND quantity IS NOT NULL))
    AND (f[12] IS NULL OR try_cast(f[12] AS DOUBLE) IS NOT NULL)
