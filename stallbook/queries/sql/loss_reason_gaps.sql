SELECT order_id, line_index, sku, line_status, loss_reason, units_rejected, status_updated_at
FROM order_line_outcomes JOIN order_line_loss_reasons USING (order_id, line_index)
WHERE loss_reason IN ('unknown', 'not_in_source') AND is_test_order IS NOT TRUE
  AND status_updated_at < TIMESTAMP '2026-07-09 12:00:00'
