SELECT order_substatus, reason_rule, count(*) AS order_count, min(day) AS first_seen, max(day) AS last_seen
FROM cancellation_reasons
JOIN (SELECT order_id, timezone('Europe/Moscow', timezone('UTC', order_updated_at))::DATE AS day
      FROM business_orders_staged) USING (order_id)
WHERE reason_is_inferred AND order_substatus NOT IN ('USER_CHANGED_MIND', 'FULL_NOT_RANSOM')
GROUP BY ALL
