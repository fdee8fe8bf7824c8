SELECT ordered_date AS date_day, sku, sum(units_ordered)::BIGINT AS units_ordered,
       sum(if(delivered_date IS NULL, 0, units_delivered))::BIGINT AS units_kept,
       sum(units_rejected)::BIGINT AS units_unredeemed,
       sum(units_returned)::BIGINT AS units_returned,
       sum(if(line_status = 'in_flight', units_delivered, 0))::BIGINT AS units_in_flight,
       sum(if(line_status = 'cancelled', units_ordered - units_rejected - units_returned, 0))::BIGINT
           AS units_cancelled,
       count(DISTINCT order_id) AS sku_orders_count
FROM order_line_outcomes WHERE ordered_date IS NOT NULL AND is_test_order IS NOT TRUE
GROUP BY ALL
