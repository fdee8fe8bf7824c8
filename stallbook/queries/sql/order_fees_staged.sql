SELECT order_id, position AS fee_index, element ->> 'type' AS fee_type,
       TRY_CAST(element ->> 'actual' AS DECIMAL(18, 2)) AS fee_amount
FROM _order_elements WHERE part = 'commissions'
