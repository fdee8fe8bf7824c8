WITH designs AS (
    SELECT model_code, model_name, sum(COLUMNS('^(units_delivered|units_lost|unredeemed)$'))::BIGINT,
           coalesce(sum(COLUMNS('^(revenue|fee_total|cogs|contribution_margin|failed_sale_fees)')), 0)::DECIMAL(18, 2)
    FROM (SELECT *, if(outcome = 'delivered', 0, fee_total) AS failed_sale_fees,
                 if(outcome = 'unredeemed', units_lost, 0) AS unredeemed FROM sales_report_daily)
    GROUP BY 1, 2
)
SELECT model_code, model_name, units_delivered, units_lost, revenue, fee_total, failed_sale_fees, cogs,
       contribution_margin, contribution_margin / nullif(revenue, 0) AS margin_share,
       cogs_estimated / nullif(cogs, 0) AS estimated_cost_share,
       if(units_delivered + units_lost < 5, NULL, unredeemed / (units_delivered + units_lost)) AS unredeemed_rate,
       rank() OVER (ORDER BY contribution_margin DESC) AS margin_rank
FROM designs
