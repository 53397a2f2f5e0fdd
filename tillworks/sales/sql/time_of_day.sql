-- uses: stg_sales
SELECT transaction_id, sale_hour, time_of_day FROM stg_sales
