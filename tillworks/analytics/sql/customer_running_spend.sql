-- uses: stg_sales
SELECT
    transaction_id, customer_id, row_number() OVER account AS purchase_number,
    sale_date - lag(sale_date) OVER account AS days_since_previous,
    sum(net_revenue_ghs) OVER account AS running_net_ghs
FROM stg_sales
WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
WINDOW account AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id)
