WITH candidates AS (
    SELECT order_id, order_status, timezone('Europe/Moscow', timezone('UTC', status_updated_at))::DATE AS status_date,
           sum(worth[1])::DECIMAL(18, 2) AS cand_buyer,
           (cand_buyer + coalesce(sum(worth[3]), 0))::DECIMAL(18, 2) AS cand_buyer_cashback,
           (cand_buyer_cashback + max(subsidy_coupons))::DECIMAL(18, 2) AS cand_buyer_cashback_coupons,
           (cand_buyer + coalesce(sum(worth[2]), 0))::DECIMAL(18, 2) AS cand_buyer_marketplace
    FROM _line_worth JOIN order_subsidy_totals USING (order_id)
    WHERE order_status IN ('DELIVERED', 'PARTIALLY_DELIVERED') OR units_returned > 0
    GROUP BY 1, 2, 3
)
SELECT * FROM _settled_orders FULL JOIN candidates USING (order_id)
