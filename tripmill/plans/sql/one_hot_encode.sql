WITH clean AS (SELECT * FROM @profile_and_clean())
SELECT *, passenger_code[2:] AS passenger_code_dropped, vendor_code[2:] AS vendor_code_dropped
FROM @holdout_codes(clean, 0)
