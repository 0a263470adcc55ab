SELECT
  report_type, test_key, first_seen, last_seen, variant_count,
  default_imps, active_imps, default_peak_imps, active_peak_imps,
  default_ctr, active_ctr,
  (active_ctr - default_ctr) / nullif(default_ctr, 0) * 100 AS ctr_delta_pct,
  default_rpm, active_rpm,
  (active_rpm - default_rpm) / nullif(default_rpm, 0) * 100 AS rpm_delta_pct,
  default_cpm, active_cpm,
  (active_cpm - default_cpm) / nullif(default_cpm, 0) * 100 AS cpm_delta_pct,
  default_revenue, active_revenue,
  (active_revenue - default_revenue) / nullif(default_revenue, 0) * 100 AS revenue_delta_pct,
  abs((active_ctr - default_ctr) / nullif(default_ctr, 0)) > 0.1::DOUBLE
    OR abs((active_rpm - default_rpm) / nullif(default_rpm, 0)) > 0.1::DOUBLE
    OR abs((active_cpm - default_cpm) / nullif(default_cpm, 0)) > 0.1::DOUBLE AS has_significant_delta
FROM {{variant_coverage}} coverage
LEFT JOIN {{pivot_arms}} arms USING (report_type, test_key)
WHERE variant_count >= 2
