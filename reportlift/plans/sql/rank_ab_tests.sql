SELECT
  report_type, test_key, has_significant_delta, cpm_delta_pct,
  row_number() OVER (
    ORDER BY has_significant_delta DESC NULLS LAST, abs(coalesce(cpm_delta_pct, 0)) DESC, report_type, test_key
  ) AS position
FROM {{active_ab_tests}}
