WITH files AS (SELECT file_id, message_id, make_timestamp(epoch_us(received_at)) AS received FROM report_files),
scheduled AS (
  SELECT
    *,
    received::DATE + to_hours(
      CASE WHEN received::TIME <= TIME '08:00' THEN 8 WHEN received::TIME <= TIME '18:00' THEN 18 ELSE 32 END
    ) AS run_time
  FROM files
)
SELECT
  strftime(run_time, '%Y-%m-%dT%H:%M:%S.000Z') AS event_timestamp,
  row_number() OVER (PARTITION BY run_time ORDER BY received, file_id) AS position,
  filename, report_type, message_id, total_rows, inserted_rows, skipped_rows, rejected_rows, qualified_variants
FROM scheduled JOIN {{file_load_stats}} stats USING (file_id)
