SELECT orderid AS order_id, programtype AS program_type, status AS order_status_coarse, substatus AS order_substatus,
       TRY_CAST(trim(cancelrequested) AS BOOLEAN) AS is_cancel_requested,
       timezone('UTC', TRY_CAST(creationdate AS TIMESTAMPTZ)) AS ordered_at,
       timezone('UTC', TRY_CAST(updatedate AS TIMESTAMPTZ)) AS order_updated_at,
       route ->> 'type' AS delivery_type,
       route ->> 'dispatchType' AS dispatch_type,
       route ->> 'deliveryServiceId' AS delivery_service_id,
       route ->> 'warehouseId' AS order_warehouse_id,
       TRY_CAST(route ->> '$.dates.fromDate' AS DATE) AS planned_delivery_from_date,
       coalesce(TRY_CAST(route ->> '$.dates.toDate' AS DATE), planned_delivery_from_date) AS planned_delivery_to_date,
       TRY_CAST(route ->> '$.dates.realDeliveryDate' AS DATE) AS real_delivery_date,
       paymenttype AS payment_type, paymentmethod AS payment_method,
       TRY_CAST(trim(fake) AS BOOLEAN) AS is_test_order
FROM (SELECT *, TRY_CAST(delivery AS JSON) AS route FROM business_orders)
QUALIFY row_number() OVER (
    PARTITION BY orderid ORDER BY _loaded_at DESC, order_updated_at DESC NULLS LAST, _source_file DESC) = 1
