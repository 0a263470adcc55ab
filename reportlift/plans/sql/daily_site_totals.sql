SELECT
  report_type, date, site, count(*) AS row_count,
  coalesce(sum(imps), 0)::BIGINT AS imps, coalesce(sum(clicks), 0)::BIGINT AS clicks,
  coalesce(sum(revenue), 0) AS revenue,
  count(*) FILTER (make_timestamp(epoch_us(ingest_timestamp))::DATE - date > 2) AS late_rows,
  max(ingest_timestamp) AS last_ingest
FROM {{union_reports}}
GROUP BY report_type, date, site
