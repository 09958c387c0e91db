SELECT DISTINCT * FROM ({{clean_trips}})
