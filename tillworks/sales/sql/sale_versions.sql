-- uses: screened_loads
-- The rows with a usable key, whatever their limits, numbered from a sale's first and from its last load.
SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date NULLS FIRST) AS from_first,
    row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date DESC NULLS LAST) AS from_last
FROM screened_loads
WHERE reason IS NULL OR reason NOT IN ('null_key', 'repeated_key')
