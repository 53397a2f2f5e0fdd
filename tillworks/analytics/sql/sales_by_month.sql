-- uses: stg_sales
SELECT *, date_trunc('month', sale_date)::DATE AS sale_month_start FROM stg_sales
