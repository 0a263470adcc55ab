WITH expected AS (
  SELECT
    *,
    CASE WHEN imps > 0 THEN 100 * clicks::DOUBLE / imps END AS true_ctr,
    CASE WHEN imps > 0 THEN imps * cpm / 1000 END AS true_revenue
  FROM {{union_reports}}
)
SELECT
  report_type, site, count(*) AS row_count,
  count(*) FILTER (ctr + rpm + cpm + revenue + imps + clicks IS NULL) AS null_rows,
  count(*) FILTER (least(imps, clicks, ctr, rpm, cpm, revenue) < 0) AS negative_rows,
  count(*) FILTER (abs(ctr - true_ctr) > 0.01 + 0.05 * abs(true_ctr) + 1e-9) AS ctr_mismatches,
  count(*) FILTER (abs(revenue - true_revenue) > 0.01 + 0.05 * abs(true_revenue) + 1e-9) AS revenue_mismatches,
  count(*) FILTER (imps > 0 AND (ctr = 0 AND clicks > 0 OR 0 IN (rpm, cpm) AND revenue > 0)) AS zero_rate_rows
FROM expected
GROUP BY report_type, site
