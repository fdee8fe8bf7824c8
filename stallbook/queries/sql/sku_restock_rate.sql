SELECT * EXCLUDE (days_back, demand_end, product_type_code, usable_index) FROM _restock_rates WHERE days_back = 0
