WITH expected AS (
    SELECT days_back, sku, sum(w * curve_rate) AS on_curve
    FROM _weighted_days JOIN sku_code_attributes USING (sku)
    JOIN _curves USING (days_back, product_type_code, month_start)
    WHERE half_life = 60 GROUP BY ALL
)
SELECT days_back, demand_end, product_type_code, if(coverage >= 0.5, season_index_raw, NULL) AS usable_index, sku,
       if(n_eff > 0 AND coalesce(on_curve, 0) = 0, NULL, shape / (coalesce(on_curve, 0) + 3 / size_index))
           AS velocity_strength,
       coalesce(velocity_strength * coalesce(curve_now, pooled_velocity), velocity_recent) AS velocity_now,
       list_median([0.5, coalesce(usable_index, 1), 1.5]) AS season_index,
       CASE WHEN usable_index = season_index THEN 'type_last_year' WHEN usable_index IS NULL THEN 'no_history'
            ELSE 'clamped' END AS season_basis,
       (season_units + 10) / (season_days + 10 / nullif(velocity_now * season_index, 0)) AS velocity_restock,
       if(season_units >= 10, 'own_season', if(season_units >= 3, 'blended', 'recent_x_season')) AS restock_basis
FROM _velocities LEFT JOIN expected USING (days_back, sku) LEFT JOIN _curves_now USING (days_back, product_type_code)
WHERE half_life = 60 AND a = 3
