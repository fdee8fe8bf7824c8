SELECT * EXCLUDE (days_back) FROM _curves WHERE days_back = 0
