WITH typed AS (
  SELECT
    *,
    CASE
      WHEN lower(concat(filename, ' ', subject)) LIKE '%media%' THEN 'Media'
      WHEN lower(concat(filename, ' ', subject)) LIKE '%video%' THEN 'Video'
      WHEN lower(concat(filename, ' ', subject)) LIKE '%content%' THEN 'Content'
    END AS kind
  FROM {{scan_attachments}}
)
SELECT
  message_id, entry_pos, thread_id, filename, attachment_id,
  CASE
    WHEN coalesce(filename, '') = '' OR coalesce(attachment_id, '') = '' THEN 'not_a_file'
    WHEN lower(right(filename, 4)) NOT IN ('.zip', '.csv') THEN 'other_format'
    WHEN kind IS NULL THEN 'unclassified'
    ELSE 'report'
  END AS verdict,
  CASE WHEN verdict = 'report' THEN kind END AS report_type
FROM typed
