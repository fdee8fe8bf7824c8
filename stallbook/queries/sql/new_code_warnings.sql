WITH codes AS (
    UNPIVOT (SELECT order_status_coarse, delivery_type, dispatch_type, payment_type, payment_method, order_substatus,
                    (order_updated_at + INTERVAL 3 HOUR)::DATE AS day
             FROM business_orders_staged)
    ON COLUMNS(* EXCLUDE day) INTO NAME column_name VALUE code
)
SELECT column_name, code, count(*) AS order_count, min(day) AS first_seen, max(day) AS last_seen
FROM codes
WHERE NOT list_contains(CASE column_name
    WHEN 'order_status_coarse' THEN ['PROCESSING', 'DELIVERY', 'PICKUP', 'DELIVERED', 'CANCELLED']
    WHEN 'delivery_type' THEN ['PICKUP', 'DELIVERY', 'POST']
    WHEN 'dispatch_type' THEN ['MARKET_BRANDED_OUTLET', 'UNKNOWN']
    WHEN 'payment_type' THEN ['PREPAID', 'POSTPAID']
    WHEN 'payment_method' THEN ['CARD_ONLINE', 'CARD_ON_DELIVERY', 'BOUND_CARD_ON_DELIVERY', 'SBP', 'BNPL_ON_DELIVERY',
                                'BNPL_BANK_ON_DELIVERY', 'BNPL_TBYB']
    ELSE ['CUSTOM', 'DAMAGED_BOX', 'DELIVERY_NOT_MANAGED_REGION', 'DELIVERY_PROBLEMS', 'DELIVERY_SERVICE_DELIVERED',
          'DELIVERY_SERVICE_RECEIVED', 'DELIVERY_SERVICE_UNDELIVERED', 'FULL_NOT_RANSOM', 'PICKUP_EXPIRED',
          'PICKUP_SERVICE_RECEIVED', 'READY_FOR_LAST_MILE', 'READY_TO_SHIP', 'REPLACING_ORDER', 'SERVICE_FAULT',
          'STARTED', 'USER_BOUGHT_CHEAPER', 'USER_CHANGED_MIND', 'USER_FORGOT_TO_USE_BONUS',
          'USER_HAS_NO_TIME_TO_PICKUP_ORDER', 'USER_NOT_PAID', 'USER_REFUSED_DELIVERY', 'USER_REFUSED_PRODUCT',
          'USER_REFUSED_QUALITY', 'USER_WANTED_ANOTHER_PAYMENT_METHOD', 'USER_WANTS_TO_CHANGE_ADDRESS',
          'USER_WANTS_TO_CHANGE_DELIVERY_DATE', 'WAREHOUSE_FAILED_TO_SHIP'] END, code)
GROUP BY ALL
