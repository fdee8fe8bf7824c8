WITH grants AS (
    SELECT order_id AS id, element ->> 'type' AS kind,
           TRY_CAST(element ->> 'amount' AS DECIMAL(18, 2))
               * if((element ->> 'operationType') = 'DEDUCTION', -1, 1) AS amount
    FROM _order_elements WHERE part = 'subsidies'
)
SELECT id AS order_id,
       coalesce(sum(amount) FILTER (kind = 'SUBSIDY'), 0)::DECIMAL(18, 2) AS subsidy_coupons,
       coalesce(sum(amount) FILTER (kind = 'CASHBACK'), 0)::DECIMAL(18, 2) AS subsidy_cashback,
       coalesce(sum(amount) FILTER (kind = 'DELIVERY'), 0)::DECIMAL(18, 2) AS subsidy_delivery
FROM _latest_orders LEFT JOIN grants USING (id)
GROUP BY id
