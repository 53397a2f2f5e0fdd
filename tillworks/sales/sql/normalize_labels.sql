WITH runs AS (
    SELECT transaction_id, regexp_extract_all(
        lower(trim(COLUMNS(['product_name', 'category', 'region', 'channel', 'payment_method']), ' ')),
        '[\p{L}\p{N}]+|[^\p{L}\p{N}]+|^$')
    FROM raw_transactions
)
SELECT transaction_id, array_to_string(
    list_transform(COLUMNS(* EXCLUDE transaction_id), lambda run: upper(run[1]) || run[2:]), '')
FROM runs
