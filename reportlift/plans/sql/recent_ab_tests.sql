-- The three names shadow the tables, so the included view sees only the window.
WITH recent AS (SELECT * FROM {{union_reports}} WHERE date BETWEEN DATE '2024-01-18' AND DATE '2024-01-31')
SELECT * FROM (
  WITH
    media_report AS (SELECT * FROM recent WHERE report_type = 'Media'),
    video_report AS (SELECT * FROM recent WHERE report_type = 'Video'),
    content_report AS (SELECT * FROM recent WHERE report_type = 'Content')
  SELECT * FROM {{active_ab_tests}}
)
