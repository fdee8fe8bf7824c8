WITH summed AS (
    SELECT sku, sum(if(is_evidence, units_kept, 0))::BIGINT AS life_units_kept,
           coalesce(sum(w * curve_rate), 0) AS on_curve
    FROM _weighted_days LEFT JOIN sku_code_attributes USING (sku)
    LEFT JOIN _curves USING (days_back, product_type_code, month_start)
    WHERE days_back = 0 GROUP BY ALL
)
SELECT sku, life_units_kept, life_units / nullif(life_days, 0) AS velocity_lifetime,
       r180_units / nullif(r180_days, 0) AS velocity_recent_180,
       season_units / nullif(season_days, 0) AS velocity_season_ly,
       on_curve / nullif(t_eff, 0) AS type_curve_on_evidence, velocity_now * season_index AS velocity_restock_prior,
       season_days / nullif(season_days + 10 / nullif(velocity_restock_prior, 0), 0) AS velocity_restock_own_share,
       60 AS restock_lead_days, 120 AS restock_horizon_days
FROM sku_sales_evidence JOIN summed USING (sku) JOIN sku_restock_rate USING (sku)
