SELECT
  report_type, debug,
  count(*) FILTER (qualifies) AS kept_rows, count(*) FILTER (NOT qualifies) AS lost_rows,
  (sum(imps::BIGINT) FILTER (qualifies))::BIGINT AS kept_imps,
  (sum(imps::BIGINT) FILTER (NOT qualifies))::BIGINT AS lost_imps,
  count(DISTINCT file_id) FILTER (NOT qualifies) AS lost_files,
  avg(cpm) FILTER (qualifies) AS kept_cpm, avg(cpm) AS full_cpm
FROM {{checked_records}} checked JOIN report_files USING (file_id)
WHERE bad_field IS NULL AND debug IS NOT NULL
GROUP BY report_type, debug
HAVING kept_rows > 0 AND lost_rows > 0
