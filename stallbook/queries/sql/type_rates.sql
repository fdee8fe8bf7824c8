SELECT * EXCLUDE (days_back, half_life, a) FROM _pooled_rates
WHERE days_back = 0 AND a = 3 AND product_type_code IS NOT NULL
