WITH loads AS (
  SELECT
    report_type, ingest_timestamp, count(*) AS row_count,
    list_sort(list(struct_pack(date, debug, site, size, format, imps, clicks, ctr, rpm, cpm, revenue))) AS contents
  FROM {{union_reports}}
  GROUP BY report_type, ingest_timestamp
)
SELECT
  report_type, ingest_timestamp, row_count,
  min(ingest_timestamp) OVER (PARTITION BY report_type, contents) AS first_loaded_at,
  ingest_timestamp = first_loaded_at AS kept
FROM loads
