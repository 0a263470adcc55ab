SELECT
  report_type, test_key, ctr_delta_pct, rpm_delta_pct, cpm_delta_pct, has_significant_delta,
  row_number() OVER (ORDER BY abs(cpm_delta_pct) DESC NULLS LAST, report_type, test_key) AS position
FROM {{active_ab_tests}}
WHERE has_significant_delta
