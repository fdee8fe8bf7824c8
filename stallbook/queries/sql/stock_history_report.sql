SELECT date_day, sku, product_type_code, model_colour_code, size,
       if(is_report_missing, 'no_report', if(is_in_stock, 'in_stock', if(is_stockout_day, 'stockout', 'not_delivered')))
           AS stock_state,
       (stock_state != 'no_report')::INTEGER AS report_day_n,
       (stock_state = 'in_stock')::INTEGER AS in_stock_day_n,
       (stock_state = 'stockout')::INTEGER AS stockout_day_n,
       in_stock_day_n * is_demand_known::INTEGER AS evidence_day_n,
       (is_demand_known AND is_full_current_run IS TRUE)::INTEGER AS full_run_evidence_day_n,
       units_ordered, units_ordered * evidence_day_n AS evidence_units_ordered,
       units_ordered * full_run_evidence_day_n AS full_run_units_ordered,
       (sum(full_run_units_ordered) OVER (PARTITION BY date_day, model_colour_code))::BIGINT
           AS mcc_full_run_units_ordered,
       if(is_report_missing, NULL, if(stock_state = 'stockout', velocity_recent, 0)) AS expected_lost_units
FROM stock_sku_daily_fact JOIN sku_velocity USING (sku) LEFT JOIN sku_code_attributes USING (sku)
LEFT JOIN size_runs_daily USING (date_day, model_colour_code)
