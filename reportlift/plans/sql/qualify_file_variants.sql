SELECT
  file_id, debug, min(record_no) FILTER (imps > 10000) AS first_record_no,
  count(*) FILTER (imps > 10000) AS busy_records, count(*) AS record_count
FROM {{checked_records}}
WHERE qualifies
GROUP BY file_id, debug
