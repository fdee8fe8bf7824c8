WITH orphans (check_name, missing_value) AS (
    SELECT 'line_sku', sku FROM order_lines_staged ANTI JOIN offers_staged USING (sku)
    UNION ALL SELECT 'stock_sku', sku FROM stock_levels_staged ANTI JOIN offers_staged USING (sku)
    UNION ALL SELECT 'cost_sku', sku FROM unit_costs_staged ANTI JOIN offers_staged USING (sku) WHERE sku_in_catalogue
    UNION ALL SELECT 'line_warehouse', warehouse_id::TEXT
        FROM order_lines_staged ANTI JOIN warehouses ON id = warehouse_id
    UNION ALL SELECT 'settlement_order', order_id::TEXT
        FROM settlement_lines_staged ANTI JOIN orders_stats ON id = order_id
    UNION ALL SELECT 'product_model', model_code FROM sku_code_attributes ANTI JOIN product_models USING (model_code)
    UNION ALL SELECT 'product_colour', colour_code
        FROM sku_code_attributes ANTI JOIN product_codes ON kind = 'colour' AND code = colour_code
)
SELECT check_name, missing_value, count(*) AS child_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
