-- uses: mart_measures
SELECT
    channel, total_transactions, unique_customers, total_units_sold,
    total_net_revenue_ghs, total_gross_profit_ghs, avg_profit_margin_pct, avg_transaction_value_ghs,
    momo_payments, cash_payments, card_payments,
    high_value_transactions, discounted_transactions, weekend_transactions, revenue_share_pct
FROM mart_measures
WHERE grain = 'channel'
