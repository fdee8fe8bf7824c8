SELECT warehouse_id, warehouse_name, count(*) AS lines_shipped, min(ordered_date) AS first_order,
       max(ordered_date) AS last_order
FROM order_line_outcomes JOIN warehouse_dimension USING (warehouse_id)
WHERE is_return_warehouse AND is_test_order IS NOT TRUE GROUP BY ALL
