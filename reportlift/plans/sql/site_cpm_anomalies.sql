WITH days AS (
  SELECT report_type, site, date, 1000 * sum(revenue) / sum(imps) AS ecpm
  FROM {{union_reports}}
  WHERE imps > 0 AND site IS NOT NULL AND date IS NOT NULL AND revenue IS NOT NULL
  GROUP BY ALL
),
histories AS (
  SELECT
    report_type, site, days.date, days.ecpm,
    count(*)::INT AS history_days, median(past.ecpm) AS baseline, mad(past.ecpm) AS spread
  FROM days JOIN days past USING (report_type, site)
  WHERE days.date - past.date BETWEEN 1 AND 28
  GROUP BY ALL
)
SELECT report_type, site, date, history_days, ecpm, baseline, (ecpm - baseline) / (1.4826 * spread) AS score
FROM histories
WHERE history_days >= 7 AND spread > 1e-9 AND abs(score) > 3.5
