WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(trim(email, ' ')) AS contact FROM customers WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM customers
    WHERE regexp_matches(phone, '[1-9]')
), reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached
    JOIN contacts AS ours ON ours.customer_id = reached.other_id
    JOIN contacts AS theirs USING (contact)
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS account_count FROM reached GROUP BY customer_id
