-- uses: events_with_amounts
SELECT
    time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(minutes_back) AS window_start, region,
    count(*) AS total_events, count(*) FILTER (is_high_value) AS high_value, sum(net) AS net_revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM events_with_amounts WHERE event_timestamp IS NOT NULL)
GROUP BY ALL
