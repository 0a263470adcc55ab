SELECT DISTINCT
  fired_at AS run_at,
  to_timestamp((floor(epoch(fired_at) / 86400) - 2) * 86400) AS cutoff,
  strftime(make_timestamp(epoch_us(fired_at)), '%Y-%m-%dT%H:%M:%S.%gZ') AS stamp
FROM scan_triggers
