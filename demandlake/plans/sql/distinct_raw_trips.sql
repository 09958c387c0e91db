SELECT DISTINCT * FROM ({{raw_trips}})
