SELECT order_id, count(*) AS transfers,
       sum(cash_in)::DECIMAL(18, 2) AS paid,
       sum(cash_out)::DECIMAL(18, 2) AS refunded,
       sum(cash_in - cash_out)::DECIMAL(18, 2) AS net_cash,
       sum(if(payout_id IS NULL, cash_in - cash_out, 0))::DECIMAL(18, 2) AS awaiting_payout,
       max(payout_date) AS last_payout_date
FROM (
    SELECT *, if(payment_type = 'PAYMENT', coalesce(payment_amount, 0), 0) AS cash_in,
           if(payment_type = 'REFUND', coalesce(payment_amount, 0), 0) AS cash_out
    FROM order_payments_staged
)
GROUP BY order_id
