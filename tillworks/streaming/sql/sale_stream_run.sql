-- uses: stream_ingest
WITH events AS (
    SELECT *, coalesce(try_cast(net_revenue AS DECIMAL(18, 2)), 0) AS net FROM stream_ingest
), leaders AS (
    SELECT dimension_name, label
    FROM events UNPIVOT (label FOR dimension_name IN (category, channel, region))
    GROUP BY dimension_name, label
    QUALIFY row_number() OVER (PARTITION BY dimension_name ORDER BY sum(net) DESC, label) = 1
)
SELECT
    (SELECT count(*) FROM sale_messages) AS messages, count(*) AS total_events,
    count(*) FILTER (is_high_value) AS high_value, count(*) FILTER (is_discounted) AS discounted,
    coalesce(sum(net), 0) AS total_revenue,
    coalesce(sum(try_cast(gross_profit AS DECIMAL(18, 2))), 0) AS total_profit,
    coalesce((SELECT label FROM leaders WHERE dimension_name = 'category'), 'N/A') AS top_category,
    coalesce((SELECT label FROM leaders WHERE dimension_name = 'channel'), 'N/A') AS top_channel,
    coalesce((SELECT label FROM leaders WHERE dimension_name = 'region'), 'N/A') AS top_region,
    high_value AS alerts, total_events AS events_logged
FROM events
