-- The live events with their amounts as decimals; a missing amount counts as 0.
SELECT *,
    coalesce(try_cast(net_revenue AS DECIMAL(18, 2)), 0) AS net,
    coalesce(try_cast(gross_profit AS DECIMAL(18, 2)), 0) AS profit
FROM sale_events
