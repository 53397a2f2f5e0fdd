WITH domains(column_name, accepted) AS (
    VALUES
        ('category',
            ['Electronics', 'Groceries', 'Clothing', 'Home & Garden', 'Health & Beauty', 'Sports', 'Automotive']),
        ('region', ['Greater Accra', 'Ashanti', 'Western', 'Eastern', 'Northern', 'Volta']),
        ('channel', ['In-Store', 'Online', 'Mobile App', 'Agent'])
)
SELECT column_name, bad_value, count(*) AS violations
FROM (FROM raw_transactions UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (category, region, channel)))
JOIN domains USING (column_name)
WHERE list_contains(accepted, bad_value) IS NOT TRUE
GROUP BY ALL
