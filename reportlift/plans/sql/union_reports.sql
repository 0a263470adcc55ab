SELECT * REPLACE ('Media' AS report_type) FROM media_report
UNION ALL
SELECT * REPLACE ('Video' AS report_type) FROM video_report
UNION ALL
SELECT * REPLACE ('Content' AS report_type) FROM content_report
