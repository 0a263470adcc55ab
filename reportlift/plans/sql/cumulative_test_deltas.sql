WITH paired AS {{paired_rows}},
days AS (SELECT DISTINCT report_type, test_key, date AS day FROM paired),
so_far AS (
  SELECT
    report_type, test_key, day,
    count(*) FILTER (NOT is_active) AS default_rows, count(*) FILTER (is_active) AS active_rows,
    count(DISTINCT is_active) FILTER (imps > 10000) = 2 AS qualified,
    avg(ctr) FILTER (NOT is_active) AS default_ctr, avg(ctr) FILTER (is_active) AS active_ctr,
    avg(rpm) FILTER (NOT is_active) AS default_rpm, avg(rpm) FILTER (is_active) AS active_rpm,
    avg(cpm) FILTER (NOT is_active) AS default_cpm, avg(cpm) FILTER (is_active) AS active_cpm
  FROM days JOIN paired USING (report_type, test_key)
  WHERE date <= day
  GROUP BY ALL
)
SELECT
  report_type, test_key, day AS date, default_rows, active_rows, qualified,
  (active_ctr - default_ctr) / nullif(default_ctr, 0) * 100 AS ctr_delta_pct,
  (active_rpm - default_rpm) / nullif(default_rpm, 0) * 100 AS rpm_delta_pct,
  (active_cpm - default_cpm) / nullif(default_cpm, 0) * 100 AS cpm_delta_pct
FROM so_far
