-- uses: stream_running_totals, stream_revenue_by_dimension
SELECT *
FROM stream_running_totals
POSITIONAL JOIN (
    SELECT
        coalesce(first(label ORDER BY net_revenue DESC, label) FILTER (dimension_name = 'category'), 'N/A')
            AS top_category,
        coalesce(first(label ORDER BY net_revenue DESC, label) FILTER (dimension_name = 'channel'), 'N/A')
            AS top_channel,
        coalesce(first(label ORDER BY net_revenue DESC, label) FILTER (dimension_name = 'region'), 'N/A')
            AS top_region
    FROM stream_revenue_by_dimension
    WHERE label IS NOT NULL
)
