WITH halves AS (
    SELECT delivered_date AS event_date, sku, 'delivered' AS outcome, NULL AS loss_reason, NULL AS kept_instead,
           units_delivered, 0 AS units_lost, 0 AS units_lost_defect, 0 AS units_lost_inferred, sku_orders_count,
           lines_count, revenue, fee_total, fee_boost, cogs, cogs_estimated, contribution_margin
    FROM sales_daily_fact
    UNION ALL
    SELECT event_date, e.sku, outcome, loss_reason, if(outcome = 'unredeemed', kept_instead, NULL), 0,
           sum(units_lost)::BIGINT, sum(units_lost_defect)::BIGINT, sum(units_lost_inferred)::BIGINT,
           count(DISTINCT order_id), count(*), 0, sum(fee_total)::DECIMAL(18, 2), sum(fee_boost)::DECIMAL(18, 2), 0, 0,
           -sum(fee_total)::DECIMAL(18, 2)
    FROM loss_events AS e LEFT JOIN kept_instead_labels USING (order_id, line_index)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT md5(array_to_string(list_transform([event_date::TEXT, sku, outcome, loss_reason, kept_instead],
                                          lambda part: coalesce(length(part) || ':' || part, '-')), '')) AS report_key,
       event_date, sku, outcome, loss_reason, kept_instead, product_type_code, model_code, model_name, size,
       lifecycle_status, (event_date - launch_date)::INTEGER AS days_since_launch,
       halves.* EXCLUDE (event_date, sku, outcome, loss_reason, kept_instead)
FROM halves LEFT JOIN product_dimension USING (sku)
