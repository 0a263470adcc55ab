WITH priced AS (SELECT * FROM {{paired_rows}} WHERE cpm IS NOT NULL),
sites AS (
  SELECT
    report_type, test_key, site, count(*) AS weight,
    avg(cpm) FILTER (NOT is_active) AS default_mean, avg(cpm) FILTER (is_active) AS active_mean
  FROM priced
  GROUP BY ALL
  HAVING count(DISTINCT is_active) = 2
),
adjusted AS (
  SELECT
    report_type, test_key, count(*) AS shared_sites,
    sum(weight * default_mean) / sum(weight) AS default_cpm, sum(weight * active_mean) / sum(weight) AS active_cpm
  FROM sites
  GROUP BY ALL
),
plain AS (
  SELECT
    report_type, test_key,
    avg(cpm) FILTER (NOT is_active) AS default_mean, avg(cpm) FILTER (is_active) AS active_mean
  FROM priced
  GROUP BY ALL
)
SELECT
  adjusted.*,
  (active_cpm - default_cpm) / nullif(default_cpm, 0) * 100 AS adjusted_delta_pct,
  (active_mean - default_mean) / nullif(default_mean, 0) * 100 AS plain_delta_pct
FROM adjusted JOIN plain USING (report_type, test_key)
