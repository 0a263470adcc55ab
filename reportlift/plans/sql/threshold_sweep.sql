WITH grid AS (
  SELECT *, unnest([2, 5, 10, 20]) AS delta_pct
  FROM (
    SELECT report_type, unnest([1000, 5000, 10000, 25000, 50000]::BIGINT[]) AS min_imps
    FROM (VALUES ('Media'), ('Video'), ('Content')) kinds(report_type)
  )
),
variants AS (
  SELECT
    report_type, test_key, variant_label AS label, max(imps) AS peak,
    avg(ctr) AS ctr, avg(rpm) AS rpm, avg(cpm) AS cpm
  FROM {{variant_rows}}
  GROUP BY ALL
),
tests AS (
  SELECT
    report_type, min_imps, delta_pct, test_key,
    max(ctr) FILTER (label = 'default') AS default_ctr, max(ctr) FILTER (label = 'active') AS active_ctr,
    max(rpm) FILTER (label = 'default') AS default_rpm, max(rpm) FILTER (label = 'active') AS active_rpm,
    max(cpm) FILTER (label = 'default') AS default_cpm, max(cpm) FILTER (label = 'active') AS active_cpm
  FROM variants JOIN grid USING (report_type)
  WHERE peak > min_imps
  GROUP BY ALL
  HAVING count(*) >= 2
),
flags AS (
  SELECT
    *,
    abs((active_ctr - default_ctr) / nullif(default_ctr, 0)) > delta_pct / 100
    OR abs((active_rpm - default_rpm) / nullif(default_rpm, 0)) > delta_pct / 100
    OR abs((active_cpm - default_cpm) / nullif(default_cpm, 0)) > delta_pct / 100 AS flag
  FROM tests
)
SELECT
  report_type, min_imps, delta_pct, count(test_key) AS test_count,
  count(*) FILTER (flag) AS flagged, count(*) FILTER (NOT flag) AS unflagged,
  count(test_key) FILTER (flag IS NULL) AS undecided
FROM grid LEFT JOIN flags USING (report_type, min_imps, delta_pct)
GROUP BY ALL
