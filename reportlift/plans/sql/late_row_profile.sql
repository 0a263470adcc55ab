WITH lags AS (
  SELECT
    report_type, (make_timestamp(epoch_us(ingest_timestamp))::DATE - date)::INT AS lag_days,
    count(*) AS row_count, count(DISTINCT ingest_timestamp) AS load_count,
    coalesce(sum(imps), 0)::BIGINT AS total_imps
  FROM {{union_reports}}
  GROUP BY ALL
)
SELECT
  *,
  (
    SELECT sum(other.row_count) FILTER (other.lag_days <= lags.lag_days) / sum(other.row_count)
    FROM lags other
    WHERE other.report_type = lags.report_type AND other.lag_days IS NOT NULL
  ) AS arrived_share
FROM lags
