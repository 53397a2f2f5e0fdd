-- uses: enrich_transactions
SELECT transaction_id, profit_margin_pct FROM enrich_transactions
