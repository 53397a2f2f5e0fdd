SELECT * FROM sale_events
