SELECT
  report_type, debug, test_key, variant_label, count(*) AS row_count,
  CASE WHEN test_key IS NOT NULL THEN count(*) OVER (PARTITION BY report_type, test_key, variant_label) END
    AS spellings
FROM {{tagged_rows}}
GROUP BY report_type, debug, test_key, variant_label
