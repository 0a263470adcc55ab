SELECT
  CASE grouping(report_type, month, site) WHEN 0 THEN 'site' WHEN 1 THEN 'month' WHEN 3 THEN 'type' ELSE 'total' END
    AS level,
  report_type, month, site, count(*) AS row_count,
  coalesce(sum(imps), 0)::BIGINT AS imps, coalesce(sum(clicks), 0)::BIGINT AS clicks,
  coalesce(sum(revenue), 0) AS revenue,
  100 * coalesce(sum(clicks), 0) / nullif(sum(imps), 0) AS ctr,
  1000 * coalesce(sum(revenue), 0) / nullif(sum(imps), 0) AS ecpm
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM {{union_reports}})
GROUP BY ROLLUP (report_type, month, site)
