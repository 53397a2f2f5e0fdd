SELECT DISTINCT * FROM sale_events
