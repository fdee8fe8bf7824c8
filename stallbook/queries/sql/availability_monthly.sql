SELECT product_type_code, date_trunc('month', date_day)::DATE AS month_start,
       sum(report_day_n)::BIGINT AS report_days, sum(in_stock_day_n)::BIGINT AS in_stock_days,
       sum(stockout_day_n)::BIGINT AS stockout_days, sum(evidence_day_n)::BIGINT AS evidence_days,
       sum(evidence_units_ordered)::BIGINT AS evidence_units,
       coalesce(sum(expected_lost_units), 0) AS expected_lost_units,
       in_stock_days / nullif(report_days, 0) AS availability, stockout_days / nullif(report_days, 0) AS stockout_share,
       evidence_units / nullif(evidence_days, 0) AS units_per_in_stock_day
FROM stock_history_report GROUP BY 1, 2
