SELECT
  report_type, test_key, count(DISTINCT variant_label) AS variant_count,
  min(date) AS first_seen, max(date) AS last_seen
FROM {{join_qualified_variants}}
GROUP BY report_type, test_key
