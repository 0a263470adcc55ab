WITH mail AS {{report_mail}},
seen AS (
  SELECT
    run_at, thread_id, row_number() OVER (PARTITION BY run_at ORDER BY max(received_at) DESC, thread_id) AS place
  FROM mail JOIN {{run_lookback_windows}} runs ON received_at BETWEEN cutoff AND run_at
  GROUP BY run_at, thread_id
)
SELECT
  thread_id, count(run_at) AS runs_seen, count(*) FILTER (place <= 10) AS runs_in_page, min(run_at) AS first_run_at
FROM (SELECT DISTINCT thread_id FROM mail) LEFT JOIN seen USING (thread_id)
GROUP BY thread_id
