WITH sides AS (
    SELECT sku, 1 AS in_report, revenue, units_delivered, units_lost, fee_total,
           if(kept_instead IS NULL, 0, units_lost) AS swapped
    FROM sales_report_daily
    UNION ALL
    SELECT sku, 0, if(is_sale, revenue, 0), if(is_sale, units_delivered, 0), lost, fee_total,
           if(is_order_partly_kept, units_rejected, 0)
    FROM (SELECT *, delivered_date IS NOT NULL AND units_delivered > 0 AS is_sale,
                 greatest(units_rejected + units_returned, 0) AS lost FROM order_lines_fact)
    JOIN order_line_loss_reasons USING (order_id, line_index)
    WHERE is_test_order IS NOT TRUE AND (is_sale OR lost > 0)
)
SELECT sku, coalesce(sum(in_report * revenue), 0)::DECIMAL(18, 2) AS report_revenue,
       coalesce(sum((1 - in_report) * revenue), 0)::DECIMAL(18, 2) AS lines_revenue,
       sum(in_report * units_delivered)::BIGINT AS report_units_delivered,
       sum((1 - in_report) * units_delivered)::BIGINT AS lines_units_delivered,
       sum(in_report * units_lost)::BIGINT AS report_units_lost,
       sum((1 - in_report) * units_lost)::BIGINT AS lines_units_lost,
       sum(in_report * fee_total)::DECIMAL(18, 2) AS report_fees,
       sum((1 - in_report) * fee_total)::DECIMAL(18, 2) AS lines_fees,
       sum(in_report * swapped)::BIGINT AS units_labelled, sum((1 - in_report) * swapped)::BIGINT AS units_partly_kept,
       (report_revenue, report_units_delivered, report_units_lost, report_fees, units_labelled)
           = (lines_revenue, lines_units_delivered, lines_units_lost, lines_fees, units_partly_kept) AS is_balanced
FROM sides GROUP BY sku
