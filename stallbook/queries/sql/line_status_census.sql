SELECT order_status, is_final, units_rejected > 0 AS has_rejected, units_returned > 0 AS has_returned,
       units_rejected + units_returned >= units_ordered AS all_units_back, line_status,
       count(*) AS lines_count, count(DISTINCT order_id) AS order_count
FROM order_line_outcomes GROUP BY ALL
