WITH counted (check_name, checked_rows, failing_rows) AS (
    SELECT 'cost_adds_up', count(*), count(*) FILTER (abs(unit_cost - cost_items_total) >= 0.01) FROM unit_costs_staged
    UNION ALL SELECT 'cost_dates_ordered', count(*), count(*) FILTER (valid_to < valid_from) FROM unit_costs_staged
    UNION ALL SELECT 'estimate_matches_basis', count(*), count(*) FILTER (is_estimate != (cost_basis = 'plan_2024'))
        FROM unit_costs_staged
    UNION ALL SELECT 'delivered_has_arrival', count(*),
        count(*) FILTER (order_status_coarse = 'DELIVERED' AND real_delivery_date IS NULL) FROM business_orders_staged
    UNION ALL SELECT 'arrival_after_order', count(*),
        count(*) FILTER (real_delivery_date < timezone('Europe/Moscow', timezone('UTC', ordered_at))::DATE)
        FROM business_orders_staged
    UNION ALL SELECT 'units_not_negative', count(*), count(*) FILTER (units_delivered < 0) FROM order_lines_fact
    UNION ALL SELECT 'sale_has_revenue', count(*), count(delivered_date) FILTER (units_delivered > 0 AND revenue <= 0)
        FROM order_lines_fact
    UNION ALL SELECT 'fit_within_bounds', count(*),
        count(*) FILTER (units_fit < units_available OR units_fit > units_available + units_freeze)
        FROM inventory_daily_fact
    UNION ALL SELECT 'turnover_matches_sales', count(*), count(*) FILTER (has_sales = (turnover_days IS NULL))
        FROM turnover_monthly_fact
    UNION ALL SELECT 'report_at_month_end', count(*), count(*) FILTER (day(report_date + 1) != 1)
        FROM turnover_monthly_fact
)
SELECT *, failing_rows = 0 AS passed FROM counted
