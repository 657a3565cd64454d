SELECT * EXCLUDE (landing_year, landing_month, is_complete) FROM drifted_records WHERE is_complete
