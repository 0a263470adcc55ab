WITH tags AS (SELECT event_id, report_type, unnest(qualified_variants) AS tag FROM {{read_ready_events}}),
named AS (
  SELECT
    report_type,
    regexp_replace(tag, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]*/[^/]+$', '', 'g') AS test_key,
    count(DISTINCT event_id) AS event_count, max(published_at) AS last_published_at
  FROM tags JOIN ready_events USING (event_id)
  WHERE report_type IS NOT NULL AND regexp_matches(tag, '/[^/]+$')
  GROUP BY ALL
)
SELECT named.*, variant_count IS NOT NULL AS listed, cpm_delta_pct, has_significant_delta
FROM named LEFT JOIN {{active_ab_tests}} tests USING (report_type, test_key)
