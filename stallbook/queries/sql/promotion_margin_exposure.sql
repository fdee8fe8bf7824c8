WITH entries AS (
    SELECT event_date AS day, revenue AS earned, contribution_margin AS margin, NULL AS funded FROM sales_report_daily
    UNION ALL
    SELECT delivered_date, NULL, NULL,
           (((price_marketplace_total * 1000)::BIGINT * units_delivered // f.units_ordered) * 0.001)::DECIMAL(18, 2)
    FROM order_lines_fact AS f JOIN order_lines_staged USING (order_id, line_index)
    WHERE delivered_date IS NOT NULL AND units_delivered > 0 AND is_test_order IS NOT TRUE
)
SELECT date_trunc('month', day)::DATE AS month_start, coalesce(sum(earned), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(margin), 0)::DECIMAL(18, 2) AS contribution_margin,
       coalesce(sum(funded), 0)::DECIMAL(18, 2) AS funded_discount,
       funded_discount / nullif(revenue, 0) AS funded_share,
       greatest(funded_discount - 0.20 * revenue, 0)::DECIMAL(18, 2) AS excess_discount,
       if(contribution_margin > 0, excess_discount / contribution_margin, NULL) AS margin_at_risk_low,
       if(contribution_margin > 0, funded_discount / contribution_margin, NULL) AS margin_at_risk_high
FROM entries GROUP BY 1
