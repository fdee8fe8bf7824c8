WITH paired AS (
    SELECT order_id, [a.ordered_date::TEXT, a.payment_type, a.is_test_order::TEXT] AS ours,
           [timezone('Europe/Moscow', timezone('UTC', ordered_at))::DATE::TEXT, b.payment_type, b.is_test_order::TEXT]
               AS theirs
    FROM orders_staged AS a JOIN business_orders_staged AS b USING (order_id)
), worded AS (
    SELECT *, [coalesce(ours[i], 'null') || ' vs ' || coalesce(theirs[i], 'null') FOR i IN [1, 2, 3]] AS vs FROM paired
)
SELECT 'coverage' AS check_name, order_id, 'missing in business_orders' AS detail
FROM orders_staged ANTI JOIN business_orders_staged USING (order_id)
UNION ALL SELECT 'ordered_date', order_id, vs[1] FROM worded WHERE ours[1] IS DISTINCT FROM theirs[1]
UNION ALL SELECT 'attributes', order_id, format('payment_type {}, is_test_order {}', vs[2], vs[3])
FROM worded WHERE ours[2:] IS DISTINCT FROM theirs[2:]
