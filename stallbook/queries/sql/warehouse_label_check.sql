SELECT DISTINCT sku, s.warehouse_sku, p.warehouse_sku AS current_warehouse_sku
FROM settlement_lines_staged AS s LEFT JOIN product_dimension AS p USING (sku)
WHERE s.warehouse_sku != sku AND s.warehouse_sku IS DISTINCT FROM p.warehouse_sku
