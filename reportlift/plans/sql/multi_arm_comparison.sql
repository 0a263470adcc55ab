WITH variants AS {{variant_metrics}},
pairs AS (
  SELECT
    report_type, test_key, a.variant_label, a.row_count,
    d.avg_ctr AS default_ctr, a.avg_ctr AS active_ctr,
    d.avg_rpm AS default_rpm, a.avg_rpm AS active_rpm,
    d.avg_cpm AS default_cpm, a.avg_cpm AS active_cpm
  FROM variants a JOIN variants d USING (report_type, test_key)
  WHERE d.variant_label = 'default' AND a.variant_label <> 'default'
)
SELECT
  report_type, test_key, variant_label, row_count,
  (active_ctr - default_ctr) / nullif(default_ctr, 0) * 100 AS ctr_delta_pct,
  (active_rpm - default_rpm) / nullif(default_rpm, 0) * 100 AS rpm_delta_pct,
  (active_cpm - default_cpm) / nullif(default_cpm, 0) * 100 AS cpm_delta_pct,
  abs((active_ctr - default_ctr) / nullif(default_ctr, 0)) > 0.1::DOUBLE
    OR abs((active_rpm - default_rpm) / nullif(default_rpm, 0)) > 0.1::DOUBLE
    OR abs((active_cpm - default_cpm) / nullif(default_cpm, 0)) > 0.1::DOUBLE AS has_significant_delta
FROM pairs
