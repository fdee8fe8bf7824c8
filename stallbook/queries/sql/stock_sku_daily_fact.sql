WITH mornings AS (
    SELECT snapshot_date + 1 AS date_day, sku,
           sum(sells * units_available)::BIGINT AS units_available_sod,
           sum(sells * units_fit)::BIGINT AS units_fit_sod,
           sum(sells * units_freeze)::BIGINT AS units_freeze_sod,
           sum(sells * (units_quarantine + units_defect + units_expired + units_utilization))::BIGINT
               AS units_unsellable_sod,
           sum((1 - sells) * units_fit)::BIGINT AS units_fit_at_returns_sod
    FROM (SELECT *, if(warehouse_role = 'returns', 0, 1) AS sells
          FROM inventory_daily_fact LEFT JOIN warehouse_attributes USING (warehouse_id))
    GROUP BY ALL
), calendar AS (
    SELECT sku, unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day,
           min(date_day) FILTER (units_fit_sod > 0) AS first_stocked_date, max(date_day) AS today,
           (SELECT max(date_day) FROM sku_demand_daily WHERE date_day <= (SELECT max(date_day) FROM mornings))
               AS latest_demand_date
    FROM mornings GROUP BY sku
)
SELECT date_day, sku, units_fit_sod IS NULL AS is_report_missing, COLUMNS('_sod$'),
       units_available_sod > 0 AS is_in_stock,
       if(is_report_missing, NULL, NOT is_in_stock AND (date_day >= first_stocked_date) IS TRUE) AS is_stockout_day,
       (date_day <= latest_demand_date) IS TRUE AS is_demand_known, date_day = today AS is_latest_day,
       coalesce(COLUMNS('^units_(ordered|kept|unredeemed|returned|in_flight|cancelled)'), 0),
       first_stocked_date, today - 1 AS latest_snapshot_date, latest_demand_date
FROM calendar LEFT JOIN mornings USING (date_day, sku) LEFT JOIN sku_demand_daily USING (date_day, sku)
