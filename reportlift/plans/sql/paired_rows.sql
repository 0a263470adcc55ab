-- The rows of the two arms of the tests in which both qualify.
SELECT *, variant_label = 'active' AS is_active
FROM {{join_qualified_variants}}
WHERE variant_label IN ('default', 'active')
QUALIFY count(DISTINCT variant_label) OVER (PARTITION BY report_type, test_key) = 2
