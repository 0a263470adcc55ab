SELECT * FROM {{variant_rows}}
QUALIFY max(imps) OVER (PARTITION BY report_type, test_key, variant_label) > 10000
