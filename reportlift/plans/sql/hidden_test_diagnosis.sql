WITH variants AS (
  SELECT
    report_type, test_key, variant_label AS label, max(imps) > 10000 AS qualifies,
    count(*) FILTER (ctr <> 0) = 0 OR count(*) FILTER (rpm <> 0) = 0 OR count(*) FILTER (cpm <> 0) = 0 AS lacks_rate
  FROM {{variant_rows}}
  GROUP BY ALL
),
tests AS (
  SELECT
    report_type, test_key, count(*) AS label_count, count(*) FILTER (qualifies) AS qualified_count,
    count(*) FILTER (qualifies AND label IN ('default', 'active')) AS arms,
    count(DISTINCT lower(label)) FILTER (qualifies AND lower(label) IN ('default', 'active')) AS lowered_arms,
    bool_or(label = 'default' AND lacks_rate) AS lacks_baseline
  FROM variants
  GROUP BY ALL
)
SELECT
  report_type, test_key, label_count, qualified_count,
  CASE
    WHEN label_count = 1 THEN 'single_label'
    WHEN qualified_count < 2 THEN 'low_traffic'
    WHEN arms < 2 AND lowered_arms = 2 THEN 'label_case'
    WHEN arms < 2 THEN 'missing_arm'
    WHEN lacks_baseline THEN 'no_baseline'
    ELSE 'comparable'
  END AS status
FROM tests
