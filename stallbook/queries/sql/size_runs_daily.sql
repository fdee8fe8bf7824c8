SELECT date_day, model_colour_code, count(DISTINCT size)::INTEGER AS sizes_total_count,
       if(count(is_in_stock) = count(*), count(DISTINCT size) FILTER (is_in_stock), NULL)::INTEGER
           AS sizes_in_stock_count,
       sizes_listed AS mcc_sizes_current_count,
       sizes_in_stock_count = sizes_total_count AS is_full_size_run,
       sizes_in_stock_count = sizes_listed AS is_full_current_run, sizes_total_count > 1 AS is_sized
FROM stock_sku_daily_fact JOIN sku_code_attributes USING (sku)
JOIN (SELECT model_colour_code, count(DISTINCT size)::INTEGER AS sizes_listed
      FROM sku_code_attributes GROUP BY ALL) USING (model_colour_code)
GROUP BY date_day, model_colour_code, sizes_listed
