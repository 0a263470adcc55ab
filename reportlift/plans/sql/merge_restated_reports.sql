SELECT *
FROM {{union_reports}}
QUALIFY date IS NULL OR ingest_timestamp = max(ingest_timestamp) OVER (PARTITION BY report_type, date, debug, site)
