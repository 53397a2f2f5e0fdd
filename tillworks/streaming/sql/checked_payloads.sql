-- Every message (repair_id is null) and repair with its payload as an object, if it is one, and the first reason, if any, why it is invalid.
WITH parsed AS (
    SELECT *, if(try(json_type(payload)) = 'OBJECT', payload, NULL)::JSON AS object
    FROM (FROM sale_messages UNION ALL BY NAME FROM message_repairs)
), typed AS (
    SELECT *,
        object ->> 'timestamp' AS time_text,
        json_type(object, ['transaction_id', 'timestamp', 'category', 'region', 'channel', 'payment_method'])
            AS texts,
        json_type(object, ['unit_price_ghs', 'discount_pct', 'gross_revenue', 'net_revenue', 'gross_profit'])
            AS numbers,
        json_type(object, ['is_high_value', 'is_discounted']) AS flags
    FROM parsed
)
SELECT message_id, repair_id, received_at, payload, object, CASE
    WHEN payload IS NULL OR payload = '' THEN 'empty'
    WHEN object IS NULL THEN 'not_an_object'
    WHEN json_type(object, 'event_id') IS DISTINCT FROM 'VARCHAR' THEN 'no_event_id'
    WHEN NOT list_has_all(['NULL', 'VARCHAR'], texts)
        OR NOT list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], numbers)
        OR NOT list_has_all(['NULL', 'BOOLEAN'], flags)
        OR json_type(object, 'quantity') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR ((object ->> 'quantity') IS NOT NULL AND try_cast(object ->> 'quantity' AS INTEGER) IS NULL)
        OR NOT regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        OR (time_text IS NOT NULL AND try_cast(time_text AS TIMESTAMP) IS NULL) THEN 'bad_field'
    END AS reason
FROM typed
