WITH earlier AS (SELECT * FROM {{union_reports}} WHERE ingest_timestamp < TIMESTAMPTZ '2024-01-15 00:00:00+00'),
stored AS (
  WITH
    media_report AS (SELECT * FROM earlier WHERE report_type = 'Media'),
    video_report AS (SELECT * FROM earlier WHERE report_type = 'Video'),
    content_report AS (SELECT * FROM earlier WHERE report_type = 'Content')
  SELECT * FROM {{active_ab_tests}}
)
SELECT
  report_type, test_key,
  CASE WHEN stored.variant_count IS NULL THEN 'appeared' ELSE 'flag_changed' END AS change,
  stored.has_significant_delta AS old_flag, fresh.has_significant_delta AS new_flag,
  stored.cpm_delta_pct AS old_cpm_delta_pct, fresh.cpm_delta_pct AS new_cpm_delta_pct
FROM {{active_ab_tests}} fresh
LEFT JOIN stored USING (report_type, test_key)
WHERE stored.variant_count IS NULL OR stored.has_significant_delta IS DISTINCT FROM fresh.has_significant_delta
