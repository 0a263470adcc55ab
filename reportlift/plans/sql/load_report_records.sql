SELECT
  TIMESTAMPTZ '2024-02-01 08:00:00+00' AS ingest_timestamp, report_type, date, debug, site, size, format,
  imps::BIGINT AS imps, clicks::BIGINT AS clicks, ctr, rpm, cpm, revenue
FROM {{checked_records}} checked JOIN report_files USING (file_id)
WHERE bad_field IS NULL AND qualifies
