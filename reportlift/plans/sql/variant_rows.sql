SELECT * FROM {{tagged_rows}} WHERE test_key IS NOT NULL
