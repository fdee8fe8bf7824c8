WITH estimates AS (
    SELECT *, CASE WHEN r180_units >= 10 THEN r180_units / r180_days WHEN life_units >= 10 THEN life_units / life_days
                   ELSE sum(life_units) OVER of_type / sum(life_days) OVER of_type END AS baseline
    FROM _velocities WINDOW of_type AS (PARTITION BY days_back, half_life, a, product_type_code)
)
SELECT half_life, a, n_eff, shape, demand_end AS cutoff_date, sku, count(*) AS target_days,
       sum(units_ordered)::BIGINT AS actual_units, sum(velocity_recent) AS predicted_units,
       sum(baseline) AS baseline_units
FROM estimates JOIN stock_sku_daily_fact USING (sku)
WHERE days_back IN (60, 120, 180, 240, 300) AND life_days > 0 AND date_day - demand_end BETWEEN 1 AND 60
  AND date_day <= latest_snapshot_date AND is_in_stock AND is_demand_known
GROUP BY ALL
