SELECT
  file_id, line_no AS header_line_no,
  line_no < 15 AND lower(line) LIKE '%debug%' AND lower(line) LIKE '%imp%' AS found,
  line AS header,
  row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC) - 1 AS body_lines
FROM report_lines
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY found DESC, line_no) = 1
