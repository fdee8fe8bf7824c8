SELECT sku, product_type_code, size, size_ratio_to_m, size_index FROM _velocities WHERE days_back = 0 AND a = 3
