SELECT sku, if(is_in_catalogue, 'unparsed_code', 'recently_deleted') AS issue, product_type_code, product_name,
       catalogue_snapshot_date, last_delivered_date
FROM product_dimension WHERE if(is_in_catalogue, NOT is_sku_parsed, catalogue_snapshot_date >= DATE '2026-07-09')
