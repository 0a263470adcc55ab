SELECT
  report_type, test_key, variant_label, date, count(*) AS row_count, max(imps) AS peak_imps,
  sum(imps)::BIGINT AS total_imps, sum(revenue) AS total_revenue,
  avg(ctr) AS avg_ctr, avg(rpm) AS avg_rpm, avg(cpm) AS avg_cpm
FROM {{variant_rows}}
GROUP BY report_type, test_key, variant_label, date
