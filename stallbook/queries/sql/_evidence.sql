SELECT days_back, half_life, sku, product_type_code, size, model_colour_code, demand_end,
       count(*) FILTER (is_evidence) AS life_days, sum(if(is_evidence, units_ordered, 0))::BIGINT AS life_units,
       count(*) FILTER (is_recent) AS r180_days, sum(if(is_recent, units_ordered, 0))::BIGINT AS r180_units,
       count(*) FILTER (is_season) AS season_days, sum(if(is_season, units_ordered, 0))::BIGINT AS season_units,
       sum(w) AS t_eff, sum(w * units_ordered) AS n_eff, sum(w * units_kept) AS kept_eff,
       sum(w * (units_ordered - units_in_flight)) AS resolved_eff,
       sum(w_ly) AS t_eff_ly, sum(w_ly * units_ordered) AS n_eff_ly
FROM _weighted_days LEFT JOIN sku_code_attributes USING (sku)
GROUP BY ALL
