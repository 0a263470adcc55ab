WITH segments AS (
  SELECT
    report_type, test_key, dimension, segment,
    count(*) FILTER (NOT is_active) AS default_rows, count(*) FILTER (is_active) AS active_rows,
    avg(ctr) FILTER (NOT is_active) AS default_ctr, avg(ctr) FILTER (is_active) AS active_ctr,
    avg(rpm) FILTER (NOT is_active) AS default_rpm, avg(rpm) FILTER (is_active) AS active_rpm,
    avg(cpm) FILTER (NOT is_active) AS default_cpm, avg(cpm) FILTER (is_active) AS active_cpm
  FROM {{paired_rows}} UNPIVOT INCLUDE NULLS (segment FOR dimension IN (site, size, format))
  GROUP BY ALL
)
SELECT
  report_type, test_key, dimension, segment, default_rows, active_rows,
  (active_ctr - default_ctr) / nullif(default_ctr, 0) * 100 AS ctr_delta_pct,
  (active_rpm - default_rpm) / nullif(default_rpm, 0) * 100 AS rpm_delta_pct,
  (active_cpm - default_cpm) / nullif(default_cpm, 0) * 100 AS cpm_delta_pct
FROM segments
WHERE default_rows > 0 AND active_rows > 0
