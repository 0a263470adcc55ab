WITH reports AS (
  SELECT 'Media' AS report_type, date, debug, imps, ctr, rpm, cpm, revenue FROM $database.media_report
  UNION ALL
  SELECT 'Video', date, debug, imps, ctr, rpm, cpm, revenue FROM $database.video_report
  UNION ALL
  SELECT 'Content', date, debug, imps, ctr, rpm, cpm, revenue FROM $database.content_report
),
tags AS (
  SELECT
    report_type, debug, substring_index(debug, '/', -1) AS tail,
    cast(sum(imps >> 32) AS decimal(19)) * 4294967296 + sum(imps & 4294967295) AS imps,
    max(imps) AS peak_imps, sum(revenue) AS revenue,
    sum(ctr) AS ctr_sum, sum(rpm) AS rpm_sum, sum(cpm) AS cpm_sum,
    count(ctr) AS ctr_count, count(rpm) AS rpm_count, count(cpm) AS cpm_count,
    min(date) AS first_seen, max(date) AS last_seen
  FROM reports
  WHERE contains(debug, '/') AND NOT endswith(debug, '/')
  GROUP BY report_type, debug
),
variants AS (
  SELECT
    report_type,
    btrim(left(debug, length(debug) - length(tail) - 1), $white_space) AS test_key,
    btrim(tail, $white_space) AS label,
    min(first_seen) AS first_seen,
    max(last_seen) AS last_seen,
    struct(
      try_cast(sum(imps) AS bigint) AS imps,
      max(peak_imps) AS peak_imps,
      try_divide(sum(ctr_sum), sum(ctr_count)) AS ctr,
      try_divide(sum(rpm_sum), sum(rpm_count)) AS rpm,
      try_divide(sum(cpm_sum), sum(cpm_count)) AS cpm,
      sum(revenue) AS revenue
    ) AS figures
  FROM tags
  GROUP BY ALL
),
tests AS (
  SELECT
    report_type, test_key, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
    count(*) AS variant_count,
    max(figures) FILTER (WHERE label = $control) AS control,
    max(figures) FILTER (WHERE label = $treatment) AS treatment
  FROM variants
  WHERE figures.peak_imps > $min_imps
  GROUP BY report_type, test_key
  HAVING count(*) >= $min_variants
),
compared AS (
  SELECT
    *,
    map_zip_with(
      map('ctr', control.ctr, 'rpm', control.rpm, 'cpm', control.cpm, 'revenue', control.revenue),
      map('ctr', treatment.ctr, 'rpm', treatment.rpm, 'cpm', treatment.cpm, 'revenue', treatment.revenue),
      (name, old, new) -> if(abs(try_divide(new - old, old)) < double('Infinity'), (new - old) / old, NULL)
    ) AS lift
  FROM tests
)
SELECT
  report_type, test_key, first_seen, last_seen, variant_count,
  control.imps AS default_imps, treatment.imps AS active_imps,
  control.peak_imps AS default_peak_imps, treatment.peak_imps AS active_peak_imps,
  control.ctr AS default_ctr, treatment.ctr AS active_ctr, lift.ctr * 100 AS ctr_delta_pct,
  control.rpm AS default_rpm, treatment.rpm AS active_rpm, lift.rpm * 100 AS rpm_delta_pct,
  control.cpm AS default_cpm, treatment.cpm AS active_cpm, lift.cpm * 100 AS cpm_delta_pct,
  control.revenue AS default_revenue, treatment.revenue AS active_revenue,
  lift.revenue * 100 AS revenue_delta_pct,
  exists(array(lift.ctr, lift.rpm, lift.cpm), rate -> abs(rate) > $delta_threshold) AS has_significant_delta
FROM compared
ORDER BY has_significant_delta DESC NULLS LAST, abs(nvl(cpm_delta_pct, 0)) DESC, report_type, test_key
