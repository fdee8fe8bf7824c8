WITH described AS (
    SELECT * FROM order_line_outcomes JOIN order_line_loss_reasons USING (order_id, line_index)
    LEFT JOIN sku_code_attributes USING (sku)
    WHERE is_test_order IS NOT TRUE
), kept AS (
    SELECT * FROM described WHERE is_order_partly_kept AND delivered_date IS NOT NULL AND units_delivered > 0
), closeness AS (
    SELECT l.order_id, l.line_index, l.sku, l.units_rejected,
           min(CASE WHEN k.model_code = l.model_code AND k.size != l.size THEN 1
                    WHEN k.model_code = l.model_code AND k.sku != l.sku THEN 2
                    WHEN k.sku = l.sku THEN 3 WHEN k.line_index IS NOT NULL THEN 4 END) AS best
    FROM described AS l LEFT JOIN kept AS k USING (order_id)
    WHERE l.units_rejected > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (best), ['other_size', 'other_colour', 'same_sku', 'other_item'][best] AS kept_instead FROM closeness
