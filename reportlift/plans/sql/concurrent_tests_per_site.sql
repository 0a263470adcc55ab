WITH spans AS (
  SELECT report_type, test_key, site, min(date) AS first_date, max(date) AS last_date
  FROM {{variant_rows}}
  WHERE site IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
),
days AS (SELECT *, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS day FROM spans),
counted AS (
  SELECT *, count(*) OVER site_day AS running, count(*) FILTER (day = first_date) OVER site_day AS starting
  FROM days
  WINDOW site_day AS (PARTITION BY report_type, site, day)
)
SELECT
  report_type, test_key, site, first_date, last_date,
  sum(if(day = first_date, running - 1, starting))::BIGINT AS overlapping_tests, max(running) AS peak_concurrent
FROM counted
GROUP BY ALL
