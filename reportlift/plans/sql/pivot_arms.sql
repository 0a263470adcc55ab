WITH variants AS {{variant_metrics}}
SELECT
  report_type, test_key,
  d.total_imps AS default_imps, a.total_imps AS active_imps,
  d.peak_imps AS default_peak_imps, a.peak_imps AS active_peak_imps,
  d.avg_ctr AS default_ctr, a.avg_ctr AS active_ctr,
  d.avg_rpm AS default_rpm, a.avg_rpm AS active_rpm,
  d.avg_cpm AS default_cpm, a.avg_cpm AS active_cpm,
  d.total_revenue AS default_revenue, a.total_revenue AS active_revenue
FROM (SELECT * FROM variants WHERE variant_label = 'default') d
FULL JOIN (SELECT * FROM variants WHERE variant_label = 'active') a USING (report_type, test_key)
