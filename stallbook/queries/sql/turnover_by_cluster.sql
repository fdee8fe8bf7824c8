WITH by_label AS (
    SELECT warehouse_sku AS sku, arg_min(product_type_code, sku) AS labelled_type FROM product_dimension GROUP BY 1
)
SELECT report_month, cluster_name, coalesce(product_type_code, labelled_type) AS product_type_code,
       count(*) AS report_rows, count(*) FILTER (NOT has_sales) AS rows_without_sales,
       coalesce(sum(units_on_stock), 0)::BIGINT AS units_on_stock,
       sum(storage_amount)::DECIMAL(18, 2) AS storage_amount,
       sum(avg_daily_volume_on_stock_l) / nullif(sum(avg_daily_volume_sold_l), 0) AS turnover_days
FROM turnover_monthly_fact LEFT JOIN product_dimension USING (sku) LEFT JOIN by_label USING (sku)
GROUP BY 1, 2, 3
