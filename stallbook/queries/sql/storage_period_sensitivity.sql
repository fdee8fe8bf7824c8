SELECT storage_days, reason AS cancellation_reason, count(*) AS order_count,
       count(*) FILTER (reason_is_inferred) AS inferred_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY storage_days) AS order_share
FROM (
    SELECT *, CASE WHEN reason_rule NOT LIKE '%storage_window' THEN cancellation_reason
                   WHEN days_at_pickup <= storage_days THEN 'refused_at_handover' ELSE 'not_collected' END AS reason
    FROM (SELECT *, unnest([2, 7, 14]) AS storage_days FROM cancellation_reasons)
)
JOIN business_orders_staged USING (order_id)
WHERE is_test_order IS NOT TRUE GROUP BY storage_days, reason
