WITH costed AS (
    SELECT l.*, c.unit_cost, c.is_estimate
    FROM order_line_outcomes AS l
    LEFT JOIN unit_costs_staged AS c
        ON c.sku = l.sku AND c.valid_from <= l.delivered_date AND l.delivered_date <= coalesce(c.valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY order_id, line_index ORDER BY c.valid_from DESC) = 1
), priced AS (
    SELECT order_id, line_index, bid_fee,
           (price_buyer_total + coalesce(price_marketplace_total, 0))::DECIMAL(18, 2) AS price_total
    FROM order_lines_staged
)
SELECT order_id, line_index, sku, warehouse_id, ordered_date, delivered_date, status_updated_at, line_status,
       loss_reason, loss_reason_is_inferred, is_test_order, units_ordered, units_rejected, units_returned,
       units_delivered, price_total,
       CASE WHEN delivered_date IS NULL THEN 0 WHEN units_ordered = 0 THEN price_total * 0
            ELSE ((price_total * 1000)::BIGINT * units_delivered // units_ordered) * 0.001
       END::DECIMAL(18, 2) AS revenue,
       fees.* EXCLUDE (order_id, line_index, is_anchor, fee_share), bid_fee, unit_cost,
       coalesce(units_delivered * unit_cost, 0)::DECIMAL(18, 2) AS cogs,
       if(is_estimate, cogs, 0) AS cogs_estimated,
       (revenue - fee_total - cogs)::DECIMAL(18, 2) AS contribution_margin
FROM costed JOIN priced USING (order_id, line_index)
JOIN order_fee_allocation AS fees USING (order_id, line_index)
JOIN order_line_loss_reasons USING (order_id, line_index)
