WITH segments AS (
    SELECT order_id, order_status = 'CANCELLED_IN_DELIVERY' AS failed,
           unnest(['payment_type', 'region', 'warehouse']) AS breakdown,
           unnest([payment_type, delivery_region_id::TEXT, warehouse_id::TEXT]) AS segment
    FROM orders_staged LEFT JOIN (SELECT * FROM order_lines_staged WHERE line_index = 0) USING (order_id)
    WHERE is_test_order IS NOT TRUE AND (failed OR order_status IN ('DELIVERED', 'PARTIALLY_DELIVERED', 'RETURNED'))
)
SELECT breakdown, segment, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (failed) AS unredeemed_orders,
       if(order_count < 5, NULL, unredeemed_orders / order_count) AS unredeemed_rate,
       coalesce(sum(fee_amount) FILTER (failed), 0)::DECIMAL(18, 2) AS failed_fees,
       coalesce(sum(fee_amount) FILTER (failed AND fee_type IN ('DELIVERY_TO_CUSTOMER', 'CROSSREGIONAL_DELIVERY')),
                0)::DECIMAL(18, 2) AS failed_delivery_fees,
       coalesce(sum(fee_amount) FILTER (failed AND fee_type IN ('RETURN_PROCESSING', 'RETURNED_ORDERS_STORAGE')),
                0)::DECIMAL(18, 2) AS failed_return_fees
FROM segments LEFT JOIN order_fees_staged USING (order_id) GROUP BY 1, 2
