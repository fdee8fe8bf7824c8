SELECT TRY_CAST(string_split(_source_file, '/')[-2] AS DATE) AS report_date, shop_sku AS sku,
       macroregion_name AS cluster_name, date_trunc('month', report_date)::DATE AS report_month,
       turnover != 'Нет продаж' AS has_sales, TRY_CAST(turnover AS DECIMAL(12, 6)) AS turnover_days,
       TRY_CAST(amount AS DECIMAL(18, 2)) IS NOT NULL AS is_storage_billed,
       coalesce(TRY_CAST(amount AS DECIMAL(18, 2)), 0) AS storage_amount,
       TRY_CAST(items_on_stock AS BIGINT) AS units_on_stock,
       TRY_CAST(avg_sold_items AS DECIMAL(12, 6)) AS avg_daily_units_sold,
       TRY_CAST(avg_sold_volume AS DECIMAL(12, 6)) AS avg_daily_volume_sold_l,
       TRY_CAST(avg_sold_volume_on_stock AS DECIMAL(12, 6)) AS avg_daily_volume_on_stock_l, market_recommendation
FROM goods_turnover
WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report_date, shop_sku, macroregion_name ORDER BY _loaded_at DESC, _source_file DESC) = 1
