-- uses: events_with_amounts
WITH paused AS (
    SELECT *,
        event_timestamp - lag(event_timestamp) OVER (PARTITION BY region, channel ORDER BY event_timestamp) AS pause
    FROM events_with_amounts
    WHERE is_high_value AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (PARTITION BY region, channel ORDER BY event_timestamp)
            AS burst
    FROM paused
)
SELECT
    region, channel, min(event_timestamp) AS first_alert_at, max(event_timestamp) AS last_alert_at,
    count(*) AS alerts, sum(net) AS net_revenue
FROM numbered
GROUP BY region, channel, burst
