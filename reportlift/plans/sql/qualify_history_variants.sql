SELECT DISTINCT report_type, test_key, variant_label, debug FROM {{variant_rows}} WHERE imps > 10000
