WITH parts AS (
  SELECT
    *,
    variant_label = 'active' AS is_active,
    regexp_replace(test_key, '[\pZ\t-\r\x85]*/[^/]+$', '') AS experiment,
    regexp_extract(test_key, '/[\pZ\t-\r\x85]*([0-9]{1,3})$', 1) AS weight
  FROM {{join_qualified_variants}}
  WHERE variant_label IN ('default', 'active')
),
experiments AS (
  SELECT
    report_type, experiment,
    list_sort(list(DISTINCT weight::INT) FILTER (NOT is_active)) AS default_weights,
    list_sort(list(DISTINCT weight::INT) FILTER (is_active)) AS active_weights,
    sum(imps) FILTER (is_active) / nullif(sum(imps), 0) AS observed_share,
    avg(cpm) FILTER (NOT is_active) AS default_cpm, avg(cpm) FILTER (is_active) AS active_cpm
  FROM parts
  WHERE weight <> ''
  GROUP BY ALL
  HAVING count(DISTINCT is_active) = 2
)
SELECT
  report_type, experiment, default_weights, active_weights,
  CASE WHEN len(default_weights) = 1 AND len(active_weights) = 1
    THEN active_weights[1] / nullif(default_weights[1] + active_weights[1], 0) END AS planned_share,
  observed_share,
  (active_cpm - default_cpm) / nullif(default_cpm, 0) * 100 AS cpm_delta_pct
FROM experiments
