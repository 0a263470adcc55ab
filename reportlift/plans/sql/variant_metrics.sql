SELECT
  report_type, test_key, variant_label, min(debug) AS debug, count(*) AS row_count, max(imps) AS peak_imps,
  sum(imps)::BIGINT AS total_imps, sum(clicks)::BIGINT AS total_clicks,
  avg(ctr) AS avg_ctr, avg(rpm) AS avg_rpm, avg(cpm) AS avg_cpm,
  sum(revenue) AS total_revenue, min(date) AS first_seen, max(date) AS last_seen
FROM {{join_qualified_variants}}
GROUP BY report_type, test_key, variant_label
