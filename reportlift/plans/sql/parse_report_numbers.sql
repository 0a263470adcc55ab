SELECT
  file_id, record_no,
  coalesce(
    TRY_CAST(
      regexp_extract(
        regexp_replace(COLUMNS('^(imps|clicks|ctr|rpm|cpm|revenue)$'), '[,$%\x{FEFF}\pZ\t-\r\x85]', '', 'g'),
        '^[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'
      ) AS DOUBLE
    ) + 0,
    0
  ) AS "\1"
FROM report_records
