-- uses: events_with_amounts
SELECT
    count(*) AS total_events,
    count(*) FILTER (is_high_value) AS high_value, count(*) FILTER (is_discounted) AS discounted,
    coalesce(sum(net), 0) AS total_revenue, coalesce(sum(profit), 0) AS total_profit
FROM events_with_amounts
