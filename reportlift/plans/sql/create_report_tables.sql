SELECT
  report_type, date, count(*) AS row_count, count(DISTINCT debug) AS tag_count, sum(imps)::BIGINT AS total_imps,
  sum(revenue) AS total_revenue, max(ingest_timestamp) AS last_ingest
FROM {{union_reports}}
GROUP BY report_type, date
