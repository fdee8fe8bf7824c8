SELECT month_start, product_type_code, (2 - grouping(month_start) - grouping(product_type_code))::INTEGER AS depth,
       coalesce(sum(contribution_margin), 0) / nullif(sum(revenue), 0) AS margin_share,
       sum(fee_total) / nullif(sum(revenue), 0) AS fee_share,
       sum(if(outcome = 'delivered', 0, fee_total)) / nullif(sum(fee_total), 0) AS failed_fee_share,
       sum(cogs_estimated) / nullif(sum(cogs), 0) AS estimated_cost_share,
       if(sum(units) < 5, NULL, sum(if(outcome = 'unredeemed', units_lost, 0)) / sum(units)) AS unredeemed_rate,
       if(sum(units) < 5, NULL, sum(if(outcome = 'returned', units_lost, 0)) / sum(units)) AS return_rate
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start, units_delivered + units_lost AS units
      FROM sales_report_daily)
GROUP BY ROLLUP (month_start, product_type_code) HAVING count(*) > 0
