WITH logs AS (SELECT *, ln(cpm) AS y FROM {{paired_rows}} WHERE cpm > 0 AND site IS NOT NULL),
arms AS (
  SELECT
    report_type, test_key, site, is_active,
    avg(y) AS mean, var_samp(y) / count(*) AS noise, min(y) < max(y) AS varies
  FROM logs
  GROUP BY ALL
  HAVING count(*) >= 5
),
sites AS (
  SELECT report_type, test_key, site, sum(if(is_active, mean, -mean)) AS d, sum(noise) AS v
  FROM arms
  GROUP BY ALL
  HAVING count(*) = 2 AND bool_or(varies)
),
fixed AS (
  SELECT *, sum(d / v) OVER test / sum(1 / v) OVER test AS fixed_lift
  FROM sites
  WINDOW test AS (PARTITION BY report_type, test_key)
  QUALIFY count(*) OVER test >= 3
),
spread AS (
  SELECT
    *,
    greatest(
      (sum((d - fixed_lift) ^ 2 / v) OVER test - count(*) OVER test + 1)
        / (sum(1 / v) OVER test - sum(1 / v ^ 2) OVER test / sum(1 / v) OVER test),
      0
    ) AS t
  FROM fixed
  WINDOW test AS (PARTITION BY report_type, test_key)
),
pooled AS (
  SELECT *, sum(d / (v + t)) OVER test / sum(1 / (v + t)) OVER test AS m
  FROM spread
  WINDOW test AS (PARTITION BY report_type, test_key)
)
SELECT report_type, test_key, site, d AS raw_lift, m AS test_lift, m + (d - m) * t / (t + v) AS shrunk_lift
FROM pooled
