SELECT
  * EXCLUDE (head, tail),
  regexp_replace(head, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS test_key,
  regexp_replace(tail, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS variant_label
FROM (
  SELECT
    *,
    CASE WHEN regexp_matches(debug, '/[^/]+$') THEN regexp_replace(debug, '/[^/]+$', '') END AS head,
    nullif(regexp_extract(debug, '[^/]+$'), '') AS tail
  FROM {{union_reports}}
  WHERE debug IS NOT NULL
)
