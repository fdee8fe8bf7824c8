SELECT *, full_run_units / nullif(sum(full_run_units) OVER of_type, 0) AS full_run_share,
       all_units / nullif(sum(all_units) OVER of_type, 0) AS naive_share
FROM (SELECT product_type_code, size, sum(full_run_evidence_day_n)::BIGINT AS full_run_days,
             sum(full_run_units_ordered)::BIGINT AS full_run_units, sum(units_ordered)::BIGINT AS all_units
      FROM stock_history_report WHERE size != 'ONE' GROUP BY ALL)
WINDOW of_type AS (PARTITION BY product_type_code)
