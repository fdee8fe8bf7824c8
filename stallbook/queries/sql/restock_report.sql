SELECT sku, model_name, size, lifecycle_status, first_stocked_date, units_available_sod, is_stockout_now,
       stockout_run_days, stockout_days_90, velocity_recent, velocity_recent_lo, velocity_recent_hi, velocity_restock,
       kept_share, units_available_sod / nullif(velocity_recent, 0) AS cover_days,
       stockout_days_90 * velocity_recent AS lost_units_90, 120 * velocity_restock AS units_ordered_horizon,
       units_ordered_horizon * kept_share AS units_kept_horizon,
       ((lifecycle_status IS NULL OR lifecycle_status NOT IN ('discontinued', 'limited'))
        AND first_stocked_date IS NOT NULL AND velocity_recent_lo * 60 >= 1
        AND (units_available_sod = 0 OR cover_days < 60)) IS TRUE AS is_restock_candidate
FROM sku_stockout_history JOIN sku_velocity USING (sku) JOIN sku_restock_rate USING (sku)
LEFT JOIN product_dimension USING (sku)
