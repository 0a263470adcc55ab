WITH filled AS (SELECT DISTINCT report_type, test_key, variant_label, date FROM {{variant_rows}}),
calendar AS (
  SELECT
    report_type, test_key, variant_label,
    unnest(generate_series(first_seen, last_seen, INTERVAL 1 DAY))::DATE AS date
  FROM {{variant_metrics}}
),
missing AS (
  SELECT
    *, date - row_number() OVER (PARTITION BY report_type, test_key, variant_label ORDER BY date)::INT AS gap
  FROM calendar ANTI JOIN filled USING (report_type, test_key, variant_label, date)
)
SELECT
  report_type, test_key, variant_label, min(date) AS gap_start, max(date) AS gap_end,
  count(*)::INT AS missing_days, count(has_rows)::INT AS one_sided_days
FROM missing
LEFT JOIN (SELECT DISTINCT report_type, test_key, date, true AS has_rows FROM filled)
  USING (report_type, test_key, date)
GROUP BY report_type, test_key, variant_label, gap
