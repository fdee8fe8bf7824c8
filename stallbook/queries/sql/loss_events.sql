WITH lost AS (
    SELECT *, timezone('Europe/Moscow', timezone('UTC', status_updated_at))::DATE AS status_date,
           delivered_date IS NOT NULL AND units_delivered > 0 AS is_sale
    FROM order_line_outcomes JOIN order_line_loss_reasons USING (order_id, line_index)
    JOIN order_fee_allocation USING (order_id, line_index)
    WHERE is_test_order IS NOT TRUE AND units_rejected + units_returned > 0
)
SELECT order_id, line_index, 'unredeemed' AS outcome, sku, coalesce(rejected_date, status_date) AS event_date,
       loss_reason, units_rejected AS units_lost, units_rejected_defect AS units_lost_defect,
       if(loss_reason_is_inferred, units_rejected, 0) AS units_lost_inferred,
       if(is_sale, 0, fee_total) AS fee_total, if(is_sale, 0, fee_boost) AS fee_boost
FROM lost WHERE units_rejected > 0
UNION ALL
SELECT order_id, line_index, 'returned', sku, coalesce(returned_date, status_date), NULL, units_returned,
       units_returned_defect, 0,
       if(is_sale OR units_rejected > 0, 0, fee_total), if(is_sale OR units_rejected > 0, 0, fee_boost)
FROM lost WHERE units_returned > 0
