SELECT *, sum(units) OVER of_type / sum(sku_days) OVER of_type AS type_level,
       (units + 10) / nullif(sku_days + 10 / nullif(type_level, 0), 0) AS curve_rate
FROM (SELECT days_back, product_type_code, month_start, count(*) AS sku_days, sum(units_ordered)::BIGINT AS units
      FROM _weighted_days JOIN sku_code_attributes USING (sku) WHERE is_evidence AND half_life = 60 GROUP BY ALL)
WINDOW of_type AS (PARTITION BY days_back, product_type_code)
