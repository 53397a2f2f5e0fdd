-- uses: stg_sales
SELECT transaction_id, sale_month, quarter_label FROM stg_sales
