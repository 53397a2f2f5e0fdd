-- uses: screened_loads
SELECT batch_date, transaction_id, product_name, store_id, quantity, reason
FROM screened_loads
WHERE batch_date IS NOT NULL AND reason IS NOT NULL
