SELECT TRY_CAST(string_split(_source_file, '/')[-2] AS DATE) AS report_date, shop_sku AS sku,
       macroregion_name AS cluster_name, market_sku, offer_name AS product_name, category,
       TRY_CAST(COLUMNS('^(length|width|height)$') AS DECIMAL(10, 1)) AS "\1_mm",
       TRY_CAST(volume AS DECIMAL(10, 3)) AS volume_l
FROM goods_turnover
WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report_date, shop_sku, macroregion_name ORDER BY _loaded_at DESC, _source_file DESC) = 1
