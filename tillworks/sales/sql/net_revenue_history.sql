-- uses: sale_versions
WITH changes AS (
    SELECT * FROM sale_versions
    QUALIFY from_first = 1 OR net_revenue_ghs
        IS DISTINCT FROM lag(net_revenue_ghs) OVER (PARTITION BY transaction_id ORDER BY from_first)
)
SELECT
    transaction_id, row_number() OVER sale AS version_number,
    net_revenue_ghs::DECIMAL(14, 2) AS net_revenue_ghs,
    processed_at::DATE AS valid_from, lead(processed_at::DATE) OVER sale AS valid_to
FROM changes
WINDOW sale AS (PARTITION BY transaction_id ORDER BY from_first)
