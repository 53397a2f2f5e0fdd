SELECT transaction_id, upper(trim(COLUMNS('^(customer|product|salesperson|store)_id$'), ' '))
FROM raw_transactions
