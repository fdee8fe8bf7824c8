WITH sold AS (FROM sales_report_daily WHERE outcome = 'delivered'),
days AS (
    SELECT *, unnest(generate_series(0, (SELECT max(event_date) FROM sold) - launch_date))::INT AS age
    FROM (SELECT DISTINCT model_code, model_name, collection, launch_date FROM product_dimension)
)
SELECT d.model_code, age AS days_since_launch, d.model_name, collection, launch_date,
       coalesce(sum(units_delivered) FILTER (event_date = launch_date + age), 0)::BIGINT AS units_delivered,
       coalesce(sum(units_delivered), 0)::BIGINT AS units_to_date,
       coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue_to_date,
       coalesce(sum(contribution_margin), 0)::DECIMAL(18, 2) AS margin_to_date
FROM days AS d LEFT JOIN sold ON sold.model_code = d.model_code AND event_date <= launch_date + age
GROUP BY 1, 2, 3, 4, 5
