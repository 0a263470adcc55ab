-- Every record with typed values, the first field at fault, and whether its tag qualifies in its file.
WITH typed AS (
  SELECT
    numbers.*, raw,
    CASE WHEN regexp_full_match(raw.date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND raw.date NOT LIKE '0000%'
      THEN TRY_CAST(raw.date AS DATE) END AS date,
    nullif(debug, '') AS debug, nullif(site, '') AS site, nullif(size, '') AS size, nullif(format, '') AS format
  FROM report_records raw JOIN {{parse_report_numbers}} numbers USING (file_id, record_no)
)
SELECT
  *,
  CASE
    WHEN raw.date <> '' AND date IS NULL THEN 'date'
    WHEN imps <> floor(imps) OR abs(imps) >= 2 ^ 63 THEN 'imps'
    WHEN clicks <> floor(clicks) OR abs(clicks) >= 2 ^ 63 THEN 'clicks'
    WHEN isinf(ctr) THEN 'ctr'
    WHEN isinf(rpm) THEN 'rpm'
    WHEN isinf(cpm) THEN 'cpm'
    WHEN isinf(revenue) THEN 'revenue'
  END AS bad_field,
  debug IS NOT NULL AND max(imps) OVER (PARTITION BY file_id, debug) > 10000 AS qualifies
FROM typed
