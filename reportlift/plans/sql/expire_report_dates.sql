SELECT
  report_type, date, count(*) AS rows_before,
  count(*) FILTER (date IS NULL OR date > DATE '2023-02-01') AS rows_after,
  coalesce(date <= DATE '2023-02-01', false) AS expired
FROM {{union_reports}}
GROUP BY report_type, date
