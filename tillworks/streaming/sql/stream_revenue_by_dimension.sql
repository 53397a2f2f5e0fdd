-- uses: events_with_amounts
SELECT dimension_name, label, sum(net) AS net_revenue
FROM events_with_amounts UNPIVOT INCLUDE NULLS (label FOR dimension_name IN (category, channel, region))
GROUP BY dimension_name, label
