SELECT
  file_id, record_no, debug, bad_field,
  CASE bad_field
    WHEN 'date' THEN raw.date WHEN 'imps' THEN raw.imps WHEN 'clicks' THEN raw.clicks WHEN 'ctr' THEN raw.ctr
    WHEN 'rpm' THEN raw.rpm WHEN 'cpm' THEN raw.cpm ELSE raw.revenue
  END AS bad_value
FROM {{checked_records}}
WHERE qualifies AND bad_field IS NOT NULL
