WITH rejected AS (
  SELECT
    file_id, record_no, report_type, raw.date AS raw_date,
    imps = floor(imps) AND abs(imps) < 2 ^ 63 AND clicks = floor(clicks) AND abs(clicks) < 2 ^ 63
      AND isfinite(ctr) AND isfinite(rpm) AND isfinite(cpm) AND isfinite(revenue) AS numbers_fit,
    CASE WHEN regexp_full_match(raw.date, '\d{4}-\d\d?-\d\d?( \d\d:\d\d)?|\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}')
      THEN try_strptime(raw.date, ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%m/%d/%Y', '%Y/%m/%d'])::DATE END AS day
  FROM {{checked_records}} checked JOIN report_files USING (file_id)
  WHERE qualifies AND bad_field IS NOT NULL
)
SELECT
  file_id, record_no, report_type, raw_date,
  numbers_fit AND (day IS NOT NULL OR coalesce(raw_date, '') = '') AS recovered,
  CASE WHEN recovered THEN day END AS date
FROM rejected
