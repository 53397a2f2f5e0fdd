-- uses: sale_versions
-- A full rebuild after every delivery.
WITH states AS (
    SELECT
        day.batch_date,
        first(sale_date ORDER BY from_first) AS sale_date,
        first(customer_id ORDER BY from_first) AS customer_id,
        last(net_revenue_ghs ORDER BY from_first)::DECIMAL(14, 2) AS net
    FROM (SELECT DISTINCT batch_date FROM transaction_batches) AS day
    JOIN sale_versions ON coalesce(sale_versions.batch_date, DATE '-infinity') <= day.batch_date
    GROUP BY day.batch_date, transaction_id
)
SELECT
    batch_date, date_trunc('month', sale_date)::DATE AS sale_month_start, count(*) AS total_transactions,
    count(DISTINCT upper(trim(customer_id, ' '))) AS unique_customers, sum(net) AS total_net_revenue_ghs
FROM states
WHERE net > 0
GROUP BY ALL
