WITH calendar AS (
    SELECT *, sum(w) OVER (PARTITION BY days_back) AS all_days
    FROM (SELECT DISTINCT days_back, date_day, month_start, 0.5 ** ((demand_end - date_day) / 60) AS w
          FROM _weighted_days WHERE date_day <= demand_end)
)
SELECT days_back, product_type_code, sum(w * curve_rate) / nullif(sum(w), 0) AS curve_now, sum(w / all_days) AS coverage
FROM _curves JOIN calendar USING (days_back, month_start) GROUP BY ALL
