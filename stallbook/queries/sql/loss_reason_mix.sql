SELECT month_start, product_type_code, outcome, loss_reason, sum(COLUMNS('^units_lost'))::BIGINT,
       max(base)::BIGINT AS units_base, if(max(base) < 5, NULL, sum(units_lost) / max(base)) AS loss_rate
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start,
             sum(units_delivered + units_lost) OVER (PARTITION BY month_start, product_type_code) AS base
      FROM sales_report_daily)
WHERE outcome != 'delivered' GROUP BY 1, 2, 3, 4
