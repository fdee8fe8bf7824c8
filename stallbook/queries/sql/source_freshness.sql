WITH loads (source, last_loaded_at, row_count) AS (
    SELECT 'orders_stats', max(_loaded_at), count(*) FROM orders_stats
    UNION ALL SELECT 'business_orders', max(_loaded_at), count(*) FROM business_orders
    UNION ALL SELECT 'goods_realization', max(_loaded_at), count(*) FROM goods_realization
    UNION ALL SELECT 'stock_reports', max(_loaded_at), count(*) FROM stock_reports
    UNION ALL SELECT 'goods_turnover', max(_loaded_at), count(*) FROM goods_turnover
    UNION ALL SELECT 'offer_mappings', max(_loaded_at), count(*) FROM offer_mappings
    UNION ALL SELECT 'warehouses', max(_loaded_at), count(*) FROM warehouses
)
SELECT source, last_loaded_at, floor(age)::BIGINT AS age_seconds, row_count,
       if(source = 'stock_reports', 1, 2) AS warn_after_days, if(source = 'stock_reports', 3, 7) AS error_after_days,
       CASE WHEN age <= warn_after_days * 86400 THEN 'pass' WHEN age <= error_after_days * 86400 THEN 'warn'
            ELSE 'error' END AS status
FROM (SELECT *, epoch(TIMESTAMP '2026-07-16 12:00:00' - last_loaded_at) AS age FROM loads)
