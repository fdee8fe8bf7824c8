SELECT snapshot_date, sku, warehouse_name, warehouse_id, min(reported_sku) AS reported_sku,
       coalesce(sum(units) FILTER (stock_type = 'AVAILABLE'), 0)::BIGINT AS units_available,
       coalesce(sum(units) FILTER (stock_type = 'FREEZE'), 0)::BIGINT AS units_freeze,
       coalesce(sum(units) FILTER (stock_type = 'FIT'), 0)::BIGINT AS units_fit,
       coalesce(sum(units) FILTER (stock_type = 'QUARANTINE'), 0)::BIGINT AS units_quarantine,
       coalesce(sum(units) FILTER (stock_type = 'DEFECT'), 0)::BIGINT AS units_defect,
       coalesce(sum(units) FILTER (stock_type = 'EXPIRED'), 0)::BIGINT AS units_expired,
       coalesce(sum(units) FILTER (stock_type = 'UTILIZATION'), 0)::BIGINT AS units_utilization,
       units_available = 0 AS is_out_of_stock
FROM stock_levels_staged
LEFT JOIN (SELECT warehouse_name, min(warehouse_id) AS warehouse_id
           FROM _latest_warehouses GROUP BY ALL) USING (warehouse_name)
WHERE sku IS NOT NULL
GROUP BY snapshot_date, sku, warehouse_name, warehouse_id
