WITH sites AS (
  SELECT
    report_type, test_key, site,
    coalesce(sum(round(revenue::VARCHAR::DECIMAL(38, 20), 2) * 100) FILTER (NOT is_active), 0)::BIGINT AS default_cents,
    coalesce(sum(round(revenue::VARCHAR::DECIMAL(38, 20), 2) * 100) FILTER (is_active), 0)::BIGINT AS active_cents
  FROM {{paired_rows}}
  WHERE site IS NOT NULL
  GROUP BY ALL
)
SELECT
  report_type, test_key,
  row_number() OVER (
    PARTITION BY report_type, test_key ORDER BY abs(active_cents - default_cents) DESC, site
  )::INT AS position,
  site, default_cents, active_cents, active_cents - default_cents AS gap_cents
FROM sites
QUALIFY position <= 5
