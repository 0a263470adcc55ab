WITH arms AS (
  SELECT
    report_type, test_key, metric,
    sum(imps * value) FILTER (NOT is_active AND imps > 0)
      / sum(imps) FILTER (NOT is_active AND imps > 0 AND value IS NOT NULL) AS default_value,
    sum(imps * value) FILTER (is_active AND imps > 0)
      / sum(imps) FILTER (is_active AND imps > 0 AND value IS NOT NULL) AS active_value,
    avg(value) FILTER (NOT is_active) AS default_plain,
    avg(value) FILTER (is_active) AS active_plain
  FROM {{paired_rows}} UNPIVOT INCLUDE NULLS (value FOR metric IN (ctr, rpm, cpm))
  GROUP BY ALL
)
SELECT
  report_type, test_key, metric, default_value, active_value,
  (active_value - default_value) / nullif(default_value, 0) * 100 AS weighted_delta_pct,
  (active_plain - default_plain) / nullif(default_plain, 0) * 100 AS plain_delta_pct
FROM arms
