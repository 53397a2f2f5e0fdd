-- uses: enriched_loads
SELECT
    transaction_id,
    first(net_revenue_ghs ORDER BY batch_date DESC, net_revenue_ghs DESC NULLS LAST)::DECIMAL(14, 2)
        AS net_revenue_ghs,
    min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date, count(*) AS deliveries
FROM enriched_loads
WHERE batch_date IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY transaction_id
