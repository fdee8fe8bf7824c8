WITH ratios AS (
    SELECT days_back, half_life, s.size,
           (sum(s.n_eff * m.t_eff / (s.t_eff + m.t_eff)) + 10)
               / (sum(m.n_eff * s.t_eff / (s.t_eff + m.t_eff)) + 10) AS ratio
    FROM _evidence AS s JOIN _evidence AS m USING (days_back, half_life, model_colour_code)
    WHERE s.size IN ('S', 'L', 'XL') AND m.size = 'M' AND s.t_eff + m.t_eff > 0
    GROUP BY ALL
), sized AS (
    SELECT *, coalesce(ratio, 1) AS size_ratio_to_m,
           size_ratio_to_m / if(product_type_code IS NULL OR sum(t_eff) OVER of_type = 0, 1,
                                sum(t_eff * coalesce(ratio, 1)) OVER of_type / sum(t_eff) OVER of_type) AS size_index
    FROM _evidence LEFT JOIN ratios USING (days_back, half_life, size)
    WINDOW of_type AS (PARTITION BY days_back, half_life, product_type_code)
)
SELECT s.*, a, season_index_raw, coalesce(type_velocity, brand_velocity) AS pooled_velocity,
       pooled_velocity * size_index AS velocity_prior,
       n_eff + a AS shape, t_eff + a / nullif(velocity_prior, 0) AS rate, shape / rate AS velocity_recent,
       (kept_eff + 10 * coalesce(type_kept_share, brand_kept_share)) / (resolved_eff + 10) AS kept_share
FROM sized AS s JOIN _pooled_rates AS p
    ON p.days_back = s.days_back AND p.half_life = s.half_life
    AND p.product_type_code IS NOT DISTINCT FROM s.product_type_code
