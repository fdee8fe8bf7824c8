WITH labels AS (
    SELECT sku, first(warehouse_sku ORDER BY report_month DESC, loaded_at DESC, warehouse_sku DESC) AS label
    FROM settlement_lines_staged WHERE warehouse_sku IS NOT NULL GROUP BY sku
), sold AS (
    SELECT sku, min(ordered_date) AS first_ordered_date,
           max(delivered_date) FILTER (units_delivered > 0 AND order_status != 'RETURNED') AS last_delivered_date
    FROM order_line_outcomes WHERE is_test_order IS FALSE GROUP BY sku
)
SELECT sku, product_name, market_category_name, product_type_code, product_type, is_sku_parsed, size, colour_name,
       model_code, model_colour_code, coalesce(model_name, model_code) AS model_name, collection, lifecycle_status,
       launch_date, discontinued_date, coalesce(label, sku) AS warehouse_sku, first_ordered_date, last_delivered_date,
       basic_price AS current_basic_price,
       coalesce(price_before_discount, basic_price) AS current_price_before_discount,
       (length_cm::DECIMAL(38, 2) * width_cm * height_cm * 0.001)::DECIMAL(18, 3) AS volume_l, is_archived,
       snapshot_date = max(snapshot_date) OVER () AS is_in_catalogue, snapshot_date AS catalogue_snapshot_date
FROM offers_staged JOIN sku_code_attributes USING (sku)
LEFT JOIN product_models USING (model_code) LEFT JOIN labels USING (sku) LEFT JOIN sold USING (sku)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY sku)
