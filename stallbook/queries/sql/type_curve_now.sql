SELECT * EXCLUDE (days_back) FROM _curves_now WHERE days_back = 0
