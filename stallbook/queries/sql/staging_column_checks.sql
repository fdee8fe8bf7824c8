WITH counted (check_name, checked_rows, failing_rows) AS (
    SELECT 'order_date_filled', count(*), count(*) - count(ordered_date) FROM orders_staged
    UNION ALL SELECT 'order_status_known', count(*), count(*) FILTER (order_status NOT IN (
        'PROCESSING', 'DELIVERY', 'PICKUP', 'DELIVERED', 'PARTIALLY_DELIVERED', 'RETURNED',
        'CANCELLED_BEFORE_PROCESSING', 'CANCELLED_IN_PROCESSING', 'CANCELLED_IN_DELIVERY')) FROM orders_staged
    UNION ALL SELECT 'order_counts_equal', count(*), abs(count(*) - (SELECT count(*) FROM business_orders_staged))
        FROM orders_staged
    UNION ALL SELECT 'line_sku_filled', count(*), count(*) - count(sku) FROM order_lines_staged
    UNION ALL SELECT 'line_units_range', count(*), count(*) FILTER (units_ordered < 1) FROM order_lines_staged
    UNION ALL SELECT 'line_order_sku_unique', count(*), count(*) FILTER (uses > 1)
        FROM (SELECT count(sku) OVER (PARTITION BY order_id, sku) AS uses FROM order_lines_staged)
    UNION ALL SELECT 'payment_id_unique', count(*), count(*) FILTER (uses > 1)
        FROM (SELECT count(payment_id) OVER (PARTITION BY payment_id) AS uses FROM order_payments_staged)
    UNION ALL SELECT 'fee_type_known', count(*), count(*) FILTER (fee_type NOT IN (
        'FEE', 'DELIVERY_TO_CUSTOMER', 'AUCTION_PROMOTION', 'PAYMENT_TRANSFER', 'AGENCY', 'CROSSREGIONAL_DELIVERY',
        'RETURN_PROCESSING', 'LOYALTY_PARTICIPATION_FEE')) FROM order_fees_staged
    UNION ALL SELECT 'event_date_share', count(*), count(*) - count(event_date) FROM order_line_events_staged
    UNION ALL SELECT 'arrival_date_share', count(*), count(*) - count(real_delivery_date) FROM business_orders_staged
)
SELECT *, CASE WHEN failing_rows <= if(check_name LIKE '%share', 0.15 * checked_rows, 0) THEN 'pass'
               WHEN regexp_matches(check_name, 'filled|range|payment_id') THEN 'error' ELSE 'warn' END AS status
FROM counted
