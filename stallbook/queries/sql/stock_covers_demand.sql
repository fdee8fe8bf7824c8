WITH judged AS (
    SELECT lag_days, coalesce(s.available, 0) < units_ordered AS is_short, coalesce(s.fit, 0) AS fit,
           same_day.fit AS fit_on_order_day
    FROM (SELECT *, unnest([1, 0]) AS lag_days FROM order_line_outcomes) AS l
    LEFT JOIN _sku_stock AS s ON s.sku = l.sku AND s.day = ordered_date - lag_days
    LEFT JOIN _sku_stock AS same_day ON same_day.sku = l.sku AND same_day.day = ordered_date
    WHERE l.sku IS NOT NULL AND is_test_order IS NOT TRUE AND ordered_date - lag_days IN (SELECT day FROM _sku_stock)
)
SELECT lag_days, count(is_short) AS known_lines, count(*) FILTER (is_short) AS short_lines,
       avg(is_short::INTEGER) AS short_share,
       if(lag_days = 1, count(*) FILTER (is_short AND fit_on_order_day > fit), NULL) AS inflow_lines,
       if(lag_days = 1, count(*) FILTER (is_short AND fit = 0), NULL) AS launch_lines
FROM (SELECT unnest([1, 0]) AS lag_days) LEFT JOIN judged USING (lag_days) GROUP BY lag_days
