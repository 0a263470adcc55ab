WITH counts AS (
  SELECT
    file_id, filename, report_type, count(record_no) AS total_rows,
    count(*) FILTER (qualifies AND bad_field IS NULL) AS inserted_rows,
    count(*) FILTER (NOT qualifies) AS skipped_rows,
    count(*) FILTER (qualifies AND bad_field IS NOT NULL) AS rejected_rows
  FROM report_files LEFT JOIN {{checked_records}} checked USING (file_id)
  GROUP BY ALL
),
tags AS (SELECT file_id, list(debug ORDER BY first_record_no) AS tags FROM {{qualify_file_variants}} GROUP BY ALL)
SELECT counts.*, coalesce(tags.tags, []) AS qualified_variants FROM counts LEFT JOIN tags USING (file_id)
