-- uses: checked_payloads
SELECT * RENAME timestamp AS event_timestamp
FROM (
    SELECT message_id, repair_id, unnest(json_transform(object, '{
        "event_id": "VARCHAR", "transaction_id": "VARCHAR", "timestamp": "TIMESTAMP", "category": "VARCHAR",
        "region": "VARCHAR", "channel": "VARCHAR", "payment_method": "VARCHAR", "unit_price_ghs": "DOUBLE",
        "quantity": "INTEGER", "discount_pct": "DOUBLE", "gross_revenue": "DOUBLE", "net_revenue": "DOUBLE",
        "gross_profit": "DOUBLE", "is_high_value": "BOOLEAN", "is_discounted": "BOOLEAN"}'))
    FROM checked_payloads
    WHERE reason IS NULL
)
