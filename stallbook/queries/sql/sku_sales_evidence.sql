SELECT sku, COLUMNS('^(life|r180|season)_|_eff') FROM _evidence WHERE days_back = 0
