WITH past AS (
    SELECT sku, max(date_day) FILTER (is_in_stock) AS last_in_stock_date,
           count(*) FILTER (is_stockout_day AND date_day > latest_snapshot_date - 90) AS recent_days
    FROM stock_sku_daily_fact WHERE date_day <= latest_snapshot_date GROUP BY sku
)
SELECT sku, units_available_sod, first_stocked_date, last_in_stock_date, is_stockout_day IS TRUE AS is_stockout_now,
       coalesce(recent_days, 0)::INTEGER AS stockout_days_90,
       if(is_stockout_day, date_day - coalesce(last_in_stock_date, first_stocked_date - 1), NULL)::INTEGER
           AS stockout_run_days
FROM stock_sku_daily_fact LEFT JOIN past USING (sku) WHERE is_latest_day
