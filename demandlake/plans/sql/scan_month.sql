SELECT * FROM ({{raw_trips}}) WHERE source_month = '2024-11'
