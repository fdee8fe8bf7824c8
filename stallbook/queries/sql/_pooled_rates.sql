WITH sums AS (
    SELECT days_back, half_life, product_type_code, sum(COLUMNS('_eff|^season_')) FROM _evidence GROUP BY ALL
), branded AS (
    SELECT *, sum(n_eff) OVER brand / nullif(sum(t_eff) OVER brand, 0) AS brand_velocity,
           sum(n_eff_ly) OVER brand / nullif(sum(t_eff_ly) OVER brand, 0) AS brand_velocity_ly,
           sum(kept_eff) OVER brand / nullif(sum(resolved_eff) OVER brand, 0) AS brand_kept_share,
           if(product_type_code IS NULL, NULL, 1) AS if_typed
    FROM sums WINDOW brand AS (PARTITION BY days_back, half_life)
)
SELECT days_back, half_life, a, product_type_code, brand_velocity, brand_velocity_ly, brand_kept_share,
       if_typed * (n_eff + a) / (t_eff + a / nullif(brand_velocity, 0)) AS type_velocity,
       if_typed * (kept_eff + 10 * brand_kept_share) / (resolved_eff + 10) AS type_kept_share,
       if(t_eff_ly < 30, NULL, if_typed) * (season_units + 10)
           / (season_days * (n_eff_ly + a) / (t_eff_ly + a / nullif(brand_velocity_ly, 0)) + 10) AS season_index_raw
FROM (SELECT *, unnest([1, 3, 10]) AS a FROM branded)
