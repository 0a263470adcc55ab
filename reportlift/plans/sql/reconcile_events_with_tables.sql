WITH facts AS (
  SELECT published_at AS moment, report_type, 1 AS reports, coalesce(inserted_rows, 0) AS announced, 0 AS kept
  FROM {{read_ready_events}} results
  JOIN (SELECT DISTINCT event_id, published_at FROM ready_events) USING (event_id)
  WHERE report_type IN ('Media', 'Video', 'Content')
  UNION ALL
  SELECT ingest_timestamp, report_type, 0, 0, 1 FROM {{union_reports}}
)
SELECT
  fired_at AS run_at, report_type, sum(reports)::BIGINT AS announced_reports,
  sum(announced)::BIGINT AS announced_rows, sum(kept)::BIGINT AS stored_rows,
  sum(announced - kept)::BIGINT AS missing_rows
FROM facts ASOF LEFT JOIN (SELECT DISTINCT fired_at FROM scan_triggers) ON moment >= fired_at
GROUP BY fired_at, report_type
