SELECT demand_end AS cutoff_date, product_type_code, count(DISTINCT sku) AS skus, count(*) AS target_days,
       sum(units_ordered)::BIGINT AS actual_units, sum(velocity_restock) AS predicted_units,
       predicted_units / nullif(actual_units, 0) AS forecast_ratio
FROM _restock_rates JOIN stock_sku_daily_fact USING (sku)
WHERE days_back IN (180, 210, 240, 270) AND velocity_restock IS NOT NULL AND date_day - demand_end BETWEEN 61 AND 180
  AND date_day <= latest_snapshot_date AND is_in_stock AND is_demand_known
GROUP BY demand_end, product_type_code
