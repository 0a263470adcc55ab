WITH events AS (SELECT DISTINCT event_id, CASE WHEN json_valid(body) THEN body END AS body FROM ready_events),
lists AS (SELECT event_id, body ->> 'timestamp' AS stamp, json_extract(body, '$.results[*]') AS items FROM events),
results AS (
  SELECT event_id, stamp, generate_subscripts(items, 1) AS position, unnest(items) AS item
  FROM lists
  WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN items])
)
SELECT
  event_id, coalesce(results.position, 0)::INT AS position,
  CASE WHEN item IS NULL THEN 'unusable' ELSE 'ok' END AS status,
  TRY_CAST(stamp AS TIMESTAMPTZ) AS event_time,
  item ->> 'filename' AS filename, item ->> 'reportType' AS report_type, item ->> 'messageId' AS message_id,
  (item ->> 'totalRows')::BIGINT AS total_rows, (item ->> 'insertedRows')::BIGINT AS inserted_rows,
  (item ->> 'skippedRows')::BIGINT AS skipped_rows, (item -> 'qualifiedVariants')::VARCHAR[] AS qualified_variants
FROM events LEFT JOIN results USING (event_id)
